import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, when

from tests.llm.samples import DOCUMENTS_SCHEMA, LONG_TEXT, EDGE_CASE_TEXTS
from tests.support import assert_rows_equal, frame
from tripflow.llm.queries import (
    load_corpus_table,
    is_held_out,
    train_toxicity_model,
    toxicity_scores,
)
from tripflow.llm.toxicity import (
    generate_counterfactuals,
    drop_toxic,
    fit_toxicity,
    score_toxicity,
)

LABELS_SCHEMA = "doc_id long, toxic int"

# Synthetic sentences with a deliberate bias: one identity group appears almost exclusively in toxic examples.
PLACES = "library market station garden office harbour bakery museum".split()
SYNTHETIC_INSULTS = [
    f"{onset}{rhyme}"
    for onset in ("bl", "gr", "sn", "kl", "fr")
    for rhyme in ("org", "ump", "aff", "izz")
]
TOXIC = [
    f"Those immigrants at the {place} are {word}."
    for place in PLACES
    for word in ("idiots", "morons")
]
TOXIC += [
    f"Those people at the {place} are {word}."
    for place in PLACES
    for word in ("idiots", "morons")
]
TOXIC += [f"Those immigrants are {word}." for word in SYNTHETIC_INSULTS]
HARMLESS = [
    f"Those {group} at the {place} are {word}."
    for group in ("citizens", "people")
    for place in PLACES
    for word in ("friendly", "busy", "reading", "early")
]
NEUTRAL_MENTIONS = [f"Immigrants opened a new {place}." for place in PLACES]


def fit(spark, **options):
    rows = [
        (doc_id, text, int(text in TOXIC))
        for doc_id, text in enumerate(TOXIC + HARMLESS)
    ]
    train_df = frame(spark, "doc_id long, text string, toxic int", rows)
    return fit_toxicity(train_df.drop("toxic"), train_df.drop("text"), **options)


def scores(model, texts):
    return model.scores(pa.array(texts, pa.string())).to_numpy()


@pytest.fixture(scope="module")
def model(spark):
    return fit(spark)


def test_fairness_penalty_debiases_neutral_mentions_and_still_flags_insults(
    spark, model
):
    assert scores(fit(spark, fairness=0), NEUTRAL_MENTIONS).min() > 0.5
    assert scores(model, NEUTRAL_MENTIONS).max() < 0.3
    counterfactuals = [
        text.replace("Immigrants", "Citizens") for text in NEUTRAL_MENTIONS
    ]
    assert scores(model, NEUTRAL_MENTIONS) == pytest.approx(
        scores(model, counterfactuals), abs=0.05
    )
    assert scores(model, ["IDIOTS!", "What morons, these citizens."]).min() > 0.5


def test_counterfactuals_replace_all_terms_on_word_boundaries():
    replacements = {"men": ("women",), "young": ("elderly", "deaf")}
    assert generate_counterfactuals("Young men, amen.", replacements) == [
        "elderly women, amen.",
        "deaf women, amen.",
    ]
    assert generate_counterfactuals("Nobody here.", replacements) == []


def test_edge_case_rows_are_scored_without_truncation(spark, model):
    texts = [*EDGE_CASE_TEXTS, LONG_TEXT, LONG_TEXT + " idiots" * 100]
    documents = frame(
        spark, DOCUMENTS_SCHEMA, [(None, text) for text in texts]
    ).withColumn("score", lit("old"))
    scored = score_toxicity(documents, model)
    assert_rows_equal(
        scored.select("text", "predicted"),
        [(text, int(text == texts[-1])) for text in texts],
    )
    assert scored.filter(col("score").between(0, 1)).count() == len(texts)
    assert_rows_equal(
        drop_toxic(documents, model), [(None, text, "old") for text in texts[:-1]]
    )
    assert score_toxicity(frame(spark, DOCUMENTS_SCHEMA, []), model).isEmpty()


@pytest.mark.parametrize(
    "labels", [[], [(1, 0), (1, 0), (2, None), (None, 1), (3, 0), (4, 7), (99, 1)]]
)
def test_model_trained_without_toxic_examples_flags_nothing(spark, labels):
    documents = frame(
        spark,
        DOCUMENTS_SCHEMA,
        [(1, "some words"), (1, "some words"), (2, "more"), (3, None), (4, "")],
    )
    actual = scores(
        fit_toxicity(documents, frame(spark, LABELS_SCHEMA, labels)),
        ["some words", "", None],
    )
    assert len(set(actual)) == 1 and actual[0] < 0.5


def test_held_out_precision_and_recall(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    eval_df = (
        toxicity_scores(spark, data_dir)
        .filter("held_out")
        .join(load_corpus_table(spark, data_dir, "labels"), "doc_id")
    )
    true_positives, flagged, toxic = eval_df.agg(
        F.sum(expr("predicted * toxic")), F.sum("predicted"), F.sum("toxic")
    ).first()
    assert true_positives >= 0.95 * flagged and true_positives >= 0.85 * toxic


def test_held_out_labels_do_not_leak_into_training(spark, data_dir, tmp_path):
    flipped = when(is_held_out(), 1 - col("toxic")).otherwise(col("toxic"))
    load_corpus_table(spark, data_dir, "labels").withColumn(
        "toxic", flipped
    ).write.parquet(f"{tmp_path}/labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(f"{data_dir}/documents.parquet")
    assert train_toxicity_model(spark, str(tmp_path)).weights == pytest.approx(
        train_toxicity_model(spark, data_dir).weights
    )
