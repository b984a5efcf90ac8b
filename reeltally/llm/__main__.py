"""The corpus commands. Each reads Parquet tables or WARC files, and writes a new folder."""

import argparse
import inspect
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from reeltally.llm import archive, warc
from reeltally.llm.block_list import learn_block_list
from reeltally.llm.decontamination import decontaminate
from reeltally.llm.extraction import extract_main_text, train_content_model
from reeltally.llm.licenses import scan_licenses
from reeltally.llm.line_dedup import dedup_lines
from reeltally.llm.packing import PackingConfig, pack_documents
from reeltally.llm.paragraph_dedup import dedup_paragraphs
from reeltally.llm.quality import RULES, make_block_list_rule, filter_documents
from reeltally.llm.simhash import drop_near_duplicates
from reeltally.llm.suffix_dedup import dedup_substrings
from reeltally.session import open_session
from reeltally.sources.sinks import validate_output_paths, write_table

# Commands whose only input is a documents table.
SIMPLE_COMMANDS: dict[str, tuple[Callable[[DataFrame], DataFrame], str]] = {
    "dedup-lines": (dedup_lines, "Remove the lines that many documents share."),
    "dedup-paragraphs": (
        dedup_paragraphs,
        "Remove the paragraphs and passages of earlier texts.",
    ),
    "dedup-substrings": (
        dedup_substrings,
        "Remove every 50 bytes that an earlier text has.",
    ),
    "dedup-documents": (
        drop_near_duplicates,
        "Keep one document of each group of near copies.",
    ),
    "scan-licenses": (scan_licenses, "List the licenses that each document states."),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. Fails if the output directory already exists or overlaps the input."""
    options = vars(_build_parser().parse_args(argv))
    spark = open_session(inputs=[options["source"]])
    validate_output_paths(spark, [options["source"]], [options["output"]])
    options.pop("run")(spark, **options)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="reeltally.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable, help_text: str | None = None
    ) -> argparse.ArgumentParser:
        help_text = help_text or inspect.getdoc(handler)
        subparser = subparsers.add_parser(name, help=help_text, description=help_text)
        subparser.set_defaults(run=handler)
        subparser.add_argument("source", metavar="INPUT")
        subparser.add_argument("output", metavar="OUTPUT")
        return subparser

    add_command("archive-pages", _archive_pages)
    add_command("archive-warc", _archive_warc)
    add_command("export-warc", _export_warc)
    add_command("extract", _extract).add_argument(
        "--train-on", help="a table of html and main text"
    )
    add_command("filter", _filter).add_argument(
        "--labels", help="a table to learn a block list from"
    )
    for name, (operator, help_text) in SIMPLE_COMMANDS.items():
        add_command(name, partial(_run_operator, operator), help_text)
    add_command("decontaminate", _decontaminate).add_argument(
        "--benchmark", required=True
    )
    pack_parser = add_command("pack", _pack)
    pack_parser.add_argument(
        "--tokenizer", required=True, help="a vocabulary file on every executor"
    )
    for name in ("capacity", "max_gap", "end_id", "pad_id"):
        pack_parser.add_argument(
            f"--{name.replace('_', '-')}",
            type=int,
            default=getattr(PackingConfig, name),
        )
    return parser


def _run_operator(
    operator: Callable, spark: SparkSession, source: str, output: str
) -> None:
    write_table(operator(spark.read.parquet(source)), output)


def _archive_pages(spark: SparkSession, source: str, output: str) -> None:
    """Store a table of pages as records in a content-addressed archive."""
    archive.archive_pages(spark.read.parquet(source), output)


def _archive_warc(spark: SparkSession, source: str, output: str) -> None:
    """Store the records of WARC files in a content-addressed archive."""
    archive.archive_records(warc.read_warc_files(spark, source), output)


def _export_warc(spark: SparkSession, source: str, output: str) -> None:
    """Write an archive's original records as gzipped WARC files."""
    warc.write_warc_files(archive.read_archive(spark, source), output)


def _extract(
    spark: SparkSession, source: str, output: str, train_on: str | None
) -> None:
    """Extract the main text of every page."""
    model = train_content_model(spark.read.parquet(train_on)) if train_on else None
    write_table(extract_main_text(spark.read.parquet(source), model), output)


def _filter(spark: SparkSession, source: str, output: str, labels: str | None) -> None:
    """Keep the documents that no quality rule rejects."""
    docs_df = spark.read.parquet(source)
    rules = list(RULES)
    if labels:
        rules.append(
            make_block_list_rule(learn_block_list(docs_df, spark.read.parquet(labels)))
        )
    write_table(filter_documents(docs_df, rules), output)


def _decontaminate(
    spark: SparkSession, source: str, output: str, benchmark: str
) -> None:
    """Keep the documents that contain no benchmark item."""
    write_table(
        decontaminate(spark.read.parquet(source), spark.read.parquet(benchmark)), output
    )


def _pack(
    spark: SparkSession, source: str, output: str, tokenizer: str, **packing: int
) -> None:
    """Tokenize the documents, and pack them into training sequences."""
    write_table(
        pack_documents(spark.read.parquet(source), tokenizer, PackingConfig(**packing)),
        output,
    )


if __name__ == "__main__":
    main()
