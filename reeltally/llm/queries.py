"""Named queries that run the corpus operators on a data directory, with reference SQL."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    col,
    count,
    crc32,
    length,
    lit,
    lower,
    lpad,
    sha1,
    sha2,
    size,
    sort_array,
    split,
    zeroifnull,
)

from reeltally.llm import (
    archive,
    decontamination,
    extraction,
    licenses,
    line_dedup,
    packing,
    paragraph_dedup,
    quality,
    simhash,
    suffix_dedup,
    warc,
)
from reeltally.llm.block_list import learn_block_list
from reeltally.llm.corpus import (
    join_annotations,
    read_benchmark,
    read_documents,
    read_labels,
    read_pages,
    select_texts,
    deduplicate_by_doc_id,
)
from reeltally.llm.tokens import tokenizer_path
from reeltally.scratch import scratch_path

TOKENIZER_FILE = "word_bpe_49k.json"

QUALITY_MEASURES_SQL = r"""
WITH split AS (
    SELECT doc_id, coalesce(text, '') AS body,
           regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words,
           list_filter(string_split(coalesce(text, ''), chr(10)),
                       lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
    FROM documents),
placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split),
phrases AS (
    SELECT doc_id, place, list(word) OVER (PARTITION BY doc_id ORDER BY place
                                           ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING) AS phrase
    FROM placed),
repeated AS (
    SELECT doc_id, place FROM phrases WHERE len(phrase) = 5
    QUALIFY count(*) OVER (PARTITION BY doc_id, phrase) > 1),
covered AS (
    SELECT doc_id, count(DISTINCT place) AS n
    FROM (SELECT doc_id, unnest(range(place, place + 5)) AS place FROM repeated) GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words,
       length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       length(regexp_replace(body, '[^#*$%&|<>]', '', 'g')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(n, 0) AS n_repeat_words,
       len(words) < 10 OR 100 * coalesce(n, 0) > 20 * len(words) AS base_failed
FROM split LEFT JOIN covered USING (doc_id)
"""


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word, symbol and repetition counts and whether it passes the rules."""
    docs = read_documents(spark, data_dir)
    return quality.assess_quality(docs, quality_rules(docs, data_dir)).drop(
        "rejected_by"
    )


def quality_rules(docs: DataFrame, data_dir: str) -> tuple[quality.Rule, ...]:
    """Return the default rules, plus a learned block list rule if ``data_dir`` contains labels."""
    labels = read_labels(docs.sparkSession, data_dir)
    if labels is None:
        return quality.RULES
    return *quality.RULES, quality.make_block_list_rule(learn_block_list(docs, labels))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every page as a WARC record, read the records back and return their metadata."""
    path = scratch_path(spark, "archive")
    archive.archive_pages(read_pages(spark, data_dir), path)
    records = archive.read_archive(spark, path).select(
        warc.extract_warc_fields(col("record")).alias("fields"),
        length("payload").cast("bigint").alias("payload_bytes"),
        sha1("payload").alias("sha1"),
    )
    fields = col("fields")
    return records.select(
        archive.parse_page_id(warc.get_field_value(fields, "WARC-Record-ID")).alias(
            "page_id"
        ),
        "payload_bytes",
        warc.hex_to_base32(col("sha1")).alias("payload_digest"),
        warc.get_field_value(fields, "WARC-Type").alias("record_type"),
        archive.parse_page_id(warc.get_field_value(fields, "WARC-Refers-To")).alias(
            "refers_to"
        ),
    )


DEDUPLICATED_LINES_SQL = r"""
WITH lines AS (
    SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS place
    FROM (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS parts FROM documents)),
keyed AS (
    SELECT *, translate(regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
                        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
    FROM lines),
common AS (
    SELECT key, max(doc_id) AS keeper FROM keyed WHERE length(key) >= 40
    GROUP BY key HAVING count(DISTINCT doc_id) >= 5),
judged AS (
    SELECT *, coalesce(keeper, doc_id) = doc_id AS kept FROM keyed LEFT JOIN common USING (key))
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (NOT kept) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (kept), '')) AS kept_sha256
FROM judged GROUP BY doc_id
"""


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's total and dropped line counts and a hash of the deduplicated text."""
    texts = deduplicate_by_doc_id(select_texts(read_documents(spark, data_dir)))
    text = col("text")
    keep_runs = col("keep_runs")
    return join_annotations(texts, line_dedup.compute_keep_bitmaps(texts)).select(
        "doc_id",
        size(split(text, "\n")).cast("bigint").alias("n_lines"),
        line_dedup.count_dropped_lines(keep_runs).alias("n_dropped"),
        sha2(line_dedup.apply_keep_bitmap(text, keep_runs), 256).alias("kept_sha256"),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece within the packed 4,096-token sequences."""
    return pack_for_training(read_documents(spark, data_dir)).drop("token_ids")


def pack_for_training(docs: DataFrame) -> DataFrame:
    """Pack documents with the default tokenizer and return each piece's token ids and checksum."""
    sequences = packing.pack_documents(docs, tokenizer_path(TOKENIZER_FILE))
    checksum = crc32("token_ids").alias("ids_crc32")
    return packing.explode_pieces(sequences).select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "token_ids",
    )


def deduplicated_paragraphs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove paragraphs and passages found in earlier documents, and report the removal counts."""
    texts = deduplicate_by_doc_id(select_texts(read_documents(spark, data_dir)))
    spans = col("spans")
    dedup_result = paragraph_dedup.remove_words(col("text"), spans)
    return (
        texts.join(paragraph_dedup.find_duplicate_spans(texts), "doc_id", "left")
        .select(
            "doc_id", spans.isNotNull().alias("has_repeats"), dedup_result.alias("left")
        )
        .select("doc_id", "has_repeats", "left.removed_words", "left.cuts", "left.text")
    )


def deduplicated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes duplicated from earlier documents and hash the remaining text."""
    zero = lit(0).cast("bigint")
    removed_bytes = aggregate(
        "spans", zero, lambda acc, span: acc + span["end"] - span["start"]
    )
    return suffix_dedup.dedup_substrings(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        removed_bytes.alias("n_removed"),
        size("spans").cast("bigint").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, benchmark item count and maximum containment."""
    docs = read_documents(spark, data_dir)
    contamination_stats = (
        decontamination.find_contamination(docs, read_benchmark(spark, data_dir))
        .groupBy("doc_id")
        .agg(count("*").alias("n_items"), F.max("containment").alias("containment"))
    )
    doc_ids = select_texts(docs).select("doc_id").dropna().distinct()
    return doc_ids.join(contamination_stats, "doc_id", "left").select(
        "doc_id",
        col("n_items").isNotNull().alias("contaminated"),
        zeroifnull("n_items").alias("n_items"),
        zeroifnull("containment").alias("containment"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash in hex and the smallest id in its near-duplicate group."""
    groups = simhash.find_near_duplicate_groups(read_documents(spark, data_dir))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's licenses and the most restrictive one with its terms and coverage."""
    license_matches = licenses.scan_licenses(read_documents(spark, data_dir))
    return license_matches.withColumn(
        "strictest", licenses.most_restrictive_match(col("matches"))
    ).select(
        "doc_id",
        "strictest.license",
        "strictest.terms",
        "strictest.coverage",
        sort_array(array_distinct("matches.license")).alias("licenses"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main text of each page and its length in characters."""
    texts = extraction.extract_main_text(read_pages(spark, data_dir))
    return texts.withColumn("n_chars", length("text").cast("bigint"))
