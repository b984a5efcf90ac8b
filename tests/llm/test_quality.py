"""Tests for quality rules, text metrics and rule ordering in the filter cascade."""

from reeltally.llm import quality
from reeltally.llm.block_list import learn_block_list
from reeltally.llm.corpus import read_documents, read_labels
from reeltally.llm.quality import Outcome, Text
from tests.llm.support import documents, generate_text
from tests.support import get_executed_plan, make_dataframe, collect_sorted_rows

# Synthetic low-quality texts, keyed by the rule that should reject each one.
LOW_QUALITY_TEXTS = {
    "too_short": generate_text(1, 9),
    "repeats_phrases": f"{generate_text(1, 6)} {generate_text(2, 40)} {generate_text(1, 6)}",
    "repeats_lines": f"{generate_text(1, 90)}" + "\nmenu" * 5,
    "full_of_symbols": generate_text(1, 30).replace(" ", "# "),
    "odd_word_length": " ".join("abcdefghijklmnop"),
    "shouts": " ".join(f"LOUDER{number}" for number in range(20)),
    "stutters": " ".join(f"{word} {word}" for word in generate_text(1, 10).split()),
    "has_blocked_word": f"{generate_text(1, 30)} Badword!",
}


def test_each_rule_rejects_only_its_target_text():
    rules = [*quality.RULES, quality.make_block_list_rule(frozenset([b"badword"]))]
    for name, text in {**LOW_QUALITY_TEXTS, None: generate_text(1, 10)}.items():
        rejected_by = [rule.__name__ for rule in rules if rule(Text(text.encode()))]
        assert rejected_by == [name][: bool(name)]


def test_metrics_for_edge_case_texts(spark):
    phrase = "a b c d e"
    corpus = {
        1: None,
        2: " \t\n\v\f\r\n",
        3: "é\N{NO-BREAK SPACE}#\x1c 😀|\nx\n \nx\n \nx\r",
        4: "go " * 7,
        5: f"{phrase} {generate_text(1, 40)} {phrase}",
        6: f"{phrase} {generate_text(1, 39)} {phrase}",
    }
    actual = collect_sorted_rows(
        quality.assess_quality(documents(spark, corpus)).drop("rejected_by")
    )
    assert actual[:4] == [
        (1, 0, 0, 0, 0, 0, True, False),
        (2, 0, 0, 0, 0, 0, True, False),
        (3, 5, 9, 2, 1, 0, True, False),
        (4, 7, 14, 0, 0, 7, True, False),
    ]
    assert [row[5:] for row in actual[4:]] == [(10, False, True), (10, True, False)]


def test_rule_ordering_ignores_documents_rejected_by_earlier_rules():
    sample_stats = [
        Outcome([True, True, False], 50, [100, 50, 100]),
        Outcome([False, False, True], 5, [10, 5, 10]),
        Outcome([False, False, False], 45, [90, 45, 90]),
    ]
    assert quality.order_rules(["twin", "cheap", "rare"], sample_stats) == [
        "cheap",
        "rare",
        "twin",
    ]


def test_cascade_orders_rules_by_measured_cost_and_short_circuits(spark):
    slow_rule_calls = spark.sparkContext.accumulator(0)

    def slow_rule(text):
        slow_rule_calls.add(1)
        return sum(range(200_000)) > 0 and text.n_words < 10

    def fast_rule(text):
        return text.n_words < 10

    docs_df = documents(
        spark, {seed: generate_text(seed, 5 if seed % 4 else 20) for seed in range(80)}
    )
    filtered_df = quality.filter_documents(docs_df, [slow_rule, fast_rule])
    slow_rule_calls.value = 0
    assert [row[0] for row in collect_sorted_rows(filtered_df)] == list(range(0, 80, 4))
    assert slow_rule_calls.value == 20


def test_block_list_learns_frequent_toxic_words_and_ignores_duplicate_texts(spark):
    toxic_texts = [
        f"{generate_text(seed, 9)} BADWORD, {generate_text(seed + 50, 9)} common"
        for seed in range(5)
    ]
    texts = [*toxic_texts, *[generate_text(9, 20)] * 9, None, "common", "badword"]
    labels_df = make_dataframe(
        spark, enumerate([1] * 15 + [0, None]), "doc_id bigint, toxic int"
    )
    docs_df = documents(spark, dict(enumerate(texts)))
    assert learn_block_list(docs_df, labels_df) == {b"badword"}
    assert learn_block_list(docs_df, labels_df.limit(0)) == set()


def test_block_list_plan_has_one_python_udf_evaluation_per_label(spark, monkeypatch):
    toxic_texts = {seed: f"{generate_text(seed, 9)} badword" for seed in range(5)}
    docs_df = documents(spark, toxic_texts | {5: "harmless"})
    plans = []
    labels_df = make_dataframe(
        spark, enumerate([1] * 5 + [0]), "doc_id bigint, toxic int"
    )
    monkeypatch.setattr(
        type(docs_df), "take", lambda df, _: plans.append(get_executed_plan(df)) or []
    )
    learn_block_list(docs_df, labels_df)
    assert [plan.count("ArrowEvalPython") for plan in plans] == [2]


def test_filter_decisions_agree_with_held_out_labels(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    docs_df = read_documents(spark, data_dir)
    labels_df = read_labels(spark, data_dir)
    block_list_rule = quality.make_block_list_rule(
        learn_block_list(docs_df, labels_df.where("doc_id % 5 > 0"))
    )
    held_out_df = labels_df.where("doc_id % 5 = 0")
    assessed_df = quality.assess_quality(
        docs_df, [*quality.RULES, block_list_rule]
    ).join(held_out_df, "doc_id")
    decisions_df = assessed_df.selectExpr(
        "quality = 1 AND toxic = 0 AS clean", "int(kept) AS kept"
    )
    pass_rates = dict(collect_sorted_rows(decisions_df.groupBy("clean").avg("kept")))
    assert pass_rates[True] >= 0.95 and pass_rates[False] <= 0.05
