"""Tests for queries against reference SQL, and all queries and stages on edge-case and empty tables."""

import duckdb
import pytest
from pyspark.sql.functions import create_map, lit

import corpus_pipeline
from reeltally.llm import queries
from reeltally.llm.corpus import read_documents
from tests.llm.support import replace_random_words, generate_text
from tests.support import (
    assert_same_rows,
    make_dataframe,
    losing_shuffle_output,
    collect_sorted_rows,
    run_checks_concurrently,
)

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
CONFLICTING_COLUMN_NAMES = "kept verdict spans keep_runs fingerprint component_id containment position count _ a.b"
ITEM = generate_text(900, 20)
FOOTER = generate_text(901, 8)

EDGE_CASE_DOCUMENTS = [
    (1, None, None, None, None),
    (2, "", "en", "a", 0),
    (3, generate_text(3, 60), "en", "a", 1),
    (3, generate_text(3, 60), "en", "a", 1),
    (4, f"a {generate_text(4, 60)}", "en", "a", 1),
    (4, f"z {generate_text(5, 60)}", None, "b", 1),
    (None, generate_text(6, 60), "en", None, 1),
    (5, generate_text(3, 60), "en", "a", None),
    (6, f"{generate_text(7, 150_000)}\n{'x' * 200_000}" + "\n" * 50_000, "en", "a", 1),
]
EDGE_CASE_PAGES = [
    (1, None, None),
    (2, "", ""),
    (3, "http://a", "<article><p>Same"),
    (3, "http://a", "<article><p>Same"),
    (None, "http://b", f"<article><p>{generate_text(1, 150_000)}"),
]

EVERY_ROW = [None, 1, 2, 3, 3, 4, 4, 5, 6]
EVERY_ID = [1, 2, 3, 4, 5, 6]
STAGES = dict(corpus_pipeline.STAGES)

# Expected output IDs for each query and stage on the edge-case rows.
EXPECTED_IDS = {
    "deduplicated_paragraphs": EVERY_ID,
    "quality_verdicts": EVERY_ROW,
    "archived_pages": [None, 1, 2, 3, 3],
    "deduplicated_substrings": EVERY_ID,
    "deduplicated_lines": EVERY_ID,
    "packed_pieces": EVERY_ROW,
    "benchmark_leaks": EVERY_ID,
    "document_licenses": EVERY_ROW,
    "page_texts": [None, 1, 2, 3, 3],
    "near_duplicates": EVERY_ID,
    "quality_rules": [None, 3, 3, 4, 4, 5, 6],
    "line_dedup": EVERY_ID,
    "simhash_near_dedup": [1, 3, 4, 6],
    "decontamination": EVERY_ID,
    "packing": EVERY_ROW,
}


def write_corpus(spark, data_dir, docs=(), pages=(), items=((1, ITEM),)) -> str:
    extra_columns = [
        create_map(lit(name), lit(1)).alias(name)
        for name in CONFLICTING_COLUMN_NAMES.split()
    ]
    tables = {
        "documents": make_dataframe(spark, docs, DOCUMENT_SCHEMA),
        "pages": make_dataframe(
            spark, pages, "page_id bigint, url string, html string"
        ),
        "benchmark": make_dataframe(spark, items, "item_id bigint, text string"),
    }
    for name, df in tables.items():
        df.select("*", *extra_columns).coalesce(2).write.parquet(
            f"{data_dir}/{name}.parquet"
        )
    return str(data_dir)


@pytest.fixture(scope="module")
def folders(spark, tmp_path_factory) -> dict[str, str]:
    return {
        "odd": write_corpus(
            spark, tmp_path_factory.mktemp("odd"), EDGE_CASE_DOCUMENTS, EDGE_CASE_PAGES
        ),
        "empty": write_corpus(spark, tmp_path_factory.mktemp("empty"), items=()),
    }


@pytest.fixture(scope="module")
def results(request, spark, folders):
    def run_query_or_stage(name, data_set):
        data_dir = folders[data_set]
        if name in STAGES:
            result_df = STAGES[name](spark, read_documents(spark, data_dir), data_dir)
        else:
            result_df = getattr(queries, name)(spark, data_dir)
        return result_df.dtypes, result_df.orderBy(result_df.columns[0]).collect()

    yield from run_checks_concurrently(request, run_query_or_stage)


@pytest.mark.parametrize("data_set", ["odd", "empty"])
@pytest.mark.parametrize("name", EXPECTED_IDS)
def test_handles_edge_case_and_empty_tables(
    request, spark, folders, results, name, data_set
):
    dtypes, rows = results[request.node.name].result()
    ids = [row[0] for row in rows if not getattr(row, "start", 0)]
    assert ids == (EXPECTED_IDS[name] if data_set == "odd" else [])
    if name in STAGES and name != "packing":
        docs_df = read_documents(spark, folders[data_set])
        input_rows = docs_df.collect()
        assert dtypes == docs_df.dtypes and all(row in input_rows for row in rows)
        assert not rows or max(row.text for row in rows if row.doc_id == 4).startswith(
            "z "
        )


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.quality_verdicts, queries.QUALITY_MEASURES_SQL),
        (queries.deduplicated_lines, queries.DEDUPLICATED_LINES_SQL),
    ],
    ids=["quality", "lines"],
)
def test_query_matches_reference_sql(spark, data_root, query, statement):
    data_dir = str(data_root / "sf0.01")
    with duckdb.connect() as connection:
        connection.from_arrow(read_documents(spark, data_dir).toArrow()).create(
            "documents"
        )
        expected = connection.sql(statement)
        assert_same_rows(
            query(spark, data_dir).select(expected.columns), expected.fetchall()
        )


@pytest.mark.parametrize(
    "query", [queries.deduplicated_substrings, queries.deduplicated_lines]
)
def test_results_are_unchanged_after_shuffle_output_loss(spark, data_root, query):
    data_dir = str(data_root / "sf0.001")
    expected = collect_sorted_rows(query(spark, data_dir))
    with losing_shuffle_output(spark, times=10, every=0.3):
        assert collect_sorted_rows(query(spark, data_dir)) == expected


def test_pipeline_applies_every_stage(spark, tmp_path):
    texts = {
        **{doc_id: f"{generate_text(doc_id, 50)}\n{FOOTER}" for doc_id in range(1, 6)},
        6: f"{FOOTER}",
        7: generate_text(7, 3_000),
        8: replace_random_words(generate_text(7, 3_000), 1),
        9: f"{generate_text(9, 200)} {ITEM}",
        10: generate_text(1, 50),
    }
    rows = [(doc_id, text, "en", "a", len(text)) for doc_id, text in texts.items()]
    packed_df = corpus_pipeline.run(spark, write_corpus(spark, tmp_path, rows))

    expected_texts = {doc_id: generate_text(doc_id, 50) for doc_id in range(1, 5)} | {
        5: texts[5],
        7: texts[7],
    }
    expected_df = queries.pack_for_training(
        make_dataframe(spark, expected_texts.items(), "doc_id bigint, text string")
    )
    assert collect_sorted_rows(
        packed_df.groupBy("doc_id").sum("length")
    ) == collect_sorted_rows(expected_df.groupBy("doc_id").sum("length"))
