"""End-to-end tests of the CLI commands, from synthetic pages to packed sequences."""

import pytest

from reeltally.llm import warc
from reeltally.llm.__main__ import main
from reeltally.llm.queries import TOKENIZER_FILE
from reeltally.llm.tokens import tokenizer_path
from tests.llm.support import generate_text
from tests.support import make_dataframe, collect_sorted_rows


@pytest.fixture
def run(spark, tmp_path):
    texts = [generate_text(0, 30), generate_text(1, 30), "too short"]
    pages = [
        (page_id, "http://a", f"<article><p>{text}")
        for page_id, text in enumerate(texts)
    ]
    make_dataframe(spark, pages, "page_id long, url string, html string").write.parquet(
        f"{tmp_path}/pages"
    )
    make_dataframe(spark, [(1, texts[0])], "item_id bigint, text string").write.parquet(
        f"{tmp_path}/items"
    )

    def run_command(name: str, source: str, output: str, *options: str) -> str:
        main([name, f"{tmp_path}/{source}", f"{tmp_path}/{output}", *options])
        return f"{tmp_path}/{output}"

    return run_command


def test_pipeline_converts_pages_to_packed_sequences(spark, run, tmp_path):
    texts = spark.read.parquet(run("extract", "pages", "texts"))
    texts.withColumnRenamed("page_id", "doc_id").write.parquet(f"{tmp_path}/docs")
    run("filter", "docs", "good")
    run("dedup-lines", "good", "lean")
    run("decontaminate", "lean", "clean", "--benchmark", f"{tmp_path}/items")
    packed_path = run(
        "pack", "clean", "packed", "--tokenizer", tokenizer_path(TOKENIZER_FILE)
    )
    assert collect_sorted_rows(
        spark.read.parquet(packed_path).select("pieces.doc_id")
    ) == [([1],)]
    with pytest.raises(ValueError, match="overlaps"):
        run("filter", "docs", "docs/inside")


def test_rearchiving_exported_warc_preserves_records(spark, run):
    run("archive-pages", "pages", "first")
    first_export = run("export-warc", "first", "files")
    run("archive-warc", "files", "second")
    second_export = run("export-warc", "second", "again")
    records = collect_sorted_rows(warc.read_warc_files(spark, first_export))
    assert (
        len(records) == 3
        and collect_sorted_rows(warc.read_warc_files(spark, second_export)) == records
    )
