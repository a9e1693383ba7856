import math

import pytest
from pyspark.sql import functions as F

from table_checks import assert_matches_sql, sf_dir
from quarry.operators import evaluation, reviews, sentiment
from quarry.plans import reviews as jobs

SF = ["sf0.01", "odd"]


@pytest.mark.parametrize("sf", SF)
def test_review_parse_matches_sql(spark, sf):
    root = sf_dir(sf)
    assert_matches_sql(jobs.review_parse(spark, root), root, jobs.REVIEW_PARSE_SQL)


# Made-up review blocks: a missing score, a worded score, a comma decimal, CRLF, a tab in
# the text and a whitespace-only block.
BLOCKS = [
    (1, "product/productId: P001\nreview/score: 3.0\nreview/text: Fine tea."),
    (2, "product/productId: P002\nreview/text: no score line"),
    (3, "product/productId: P003\nreview/score: five\nreview/text: worded"),
    (4, "product/productId: P004\r\nreview/score: 4,0\r\nreview/text: comma"),
    (5, "product/productId: P005\r\nreview/score: 5.0\r\nreview/text: tab\there <br />"),
    (6, "   \n  "),
    (7, "review/score: 2.0\nreview/text: no product"),
]


def test_parse_edges(spark):
    df = spark.createDataFrame(BLOCKS, "block_id long, block string")
    parsed = {r.block_id: r for r in reviews.parse_reviews(df).collect()}
    assert 6 not in parsed
    assert parsed[2].rating == 0.0 and parsed[3].rating is None and parsed[4].rating is None
    assert parsed[5].text == "tab\there <br />" and parsed[5].product_id == "P005"
    kept = {r.block_id for r in reviews.valid_reviews(reviews.parse_reviews(df)).collect()}
    assert kept == {1, 2, 5}


def test_binary_report_worked_example(spark):
    pairs = [(5.0, "positive"), (3.0, "positive"), (2.0, "positive"), (1.0, "negative"),
             (4.0, "negative"), (5.0, "nil")]
    df = spark.createDataFrame(pairs, "rating double, label string")
    r = jobs.sentiment_report(df).collect()[0]
    assert (r.tp, r.fp, r.tn, r.fn) == (2, 1, 1, 1)
    assert math.isclose(r.precision, 2 / 3) and math.isclose(r.recall, 2 / 3)
    assert (r.share_tp, r.share_fn, r.share_fp, r.share_tn) == (0.4, 0.2, 0.2, 0.2)
    labels = {(x.truth, x.predicted): x.text
              for x in evaluation.confusion_percent_labels(
                  evaluation.normalized_confusion(evaluation.binary_confusion(df))).collect()}
    assert labels[("positive", "positive")] == "40.00%"


def test_empty_report_is_zero(spark):
    df = spark.createDataFrame([(5.0, "nil")], "rating double, label string")
    r = jobs.sentiment_report(df).collect()[0]
    assert (r.tp, r.precision, r.share_tp) == (0, 0.0, 0.0)


def test_tsv_round_trip_keeps_tabs_and_quotes(spark, tmp_out):
    rows = [("P1", 5.0, 'tab\there "quoted"', "positive"), ("P2", 0.0, "line\nbreak ", "negative"),
            ("P3", 2.5, "  padded  ", "nil")]
    df = spark.createDataFrame(rows, "product_id string, rating double, text string, label string")
    reviews.write_labelled_reviews(df, tmp_out)
    back = reviews.read_labelled_reviews(spark, tmp_out).collect()
    assert sorted(map(tuple, back)) == sorted(rows)


def test_scorer_builds_model_once_and_maps_labels(spark):
    df = spark.createDataFrame([(1, "good"), (2, "bad"), (3, "boom")], "id long, text string")

    def factory():
        def predict(texts):
            if any(t == "boom" for t in texts):
                raise RuntimeError("model failure")
            return [{"label": "LABEL_1" if t == "good" else "LABEL_0"} for t in texts]
        return predict

    got = {r.id: r.label for r in reviews.classify_sentiment(df.coalesce(1), factory).collect()}
    assert got == {1: "positive", 2: "negative", 3: "nil"}


def test_classifier_gets_whole_reviews(spark):
    from quarry.operators.reviews import classify_sentiment
    rows = [(1, "plain " * 200 + "awful"), (2, None)]  # made up; the telling word comes last
    model = lambda: lambda texts: ["negative" if "awful" in t else "positive" for t in texts]
    found = classify_sentiment(spark.createDataFrame(rows, "id int, text string"), model)
    assert {r.id: r.label for r in found.collect()} == {1: "negative", 2: "positive"}


def test_dump_to_reviews(spark, tmp_path):
    from quarry.operators.reviews import parse_reviews, read_record_blocks
    block = "product/productId: P1{0}review/score: 4.0{0}review/text: made up"
    for name, end in (("unix", "\n"), ("dos", "\r\n")):
        (tmp_path / name).write_bytes((block.format(end) + 2 * end + block.format(end)).encode())
        rows = parse_reviews(read_record_blocks(spark, str(tmp_path / name), end)).collect()
        assert [(r.product_id, r.rating, r.text) for r in rows] == [("P1", 4.0, "made up")] * 2


def test_trained_classifier_on_held_out_reviews(spark, tmp_out):
    root = sf_dir("sf0.1")
    rows = jobs.train_classifier(spark, root, f"{tmp_out}/classifier").collect()
    held = [row for row in rows if row.held_out]
    assert 0.15 < len(held) / len(rows) < 0.25 and len(rows) == jobs.review_parse(spark, root).count()
    for actual in ("positive", "negative"):
        right = [row.predicted == actual for row in held if row.actual == actual]
        assert sum(right) / len(right) >= 0.75
    scored = jobs.review_sentiment_scoring(spark, root, f"{tmp_out}/classifier")
    assert scored.count() == len(rows)
    assert (scored.where("label = 'positive'").count()) == sum(row.predicted == "positive" for row in rows)


def test_classifier_reads_only_text_and_training_ratings(spark):
    """Made-up reviews: equal texts, upper case, and other ratings on the held-out side."""
    texts = [f"{'good' if i % 3 else 'bad'} thing{i % 40} Straße" for i in range(300)]
    rows = [(i, text, float(1 + 3 * (i % 3 > 0))) for i, text in enumerate(texts)]

    def chances(rows, parts):
        data = spark.createDataFrame(rows, "block_id int, text string, rating double").repartition(parts).select(
            "*", sentiment.held_out(F.col("text"), 3).alias("held_out"),
            sentiment.actual_sentiment(F.col("rating")).alias("actual"))
        fitted = sentiment.fit_sentiment(data.where("NOT held_out"))
        loud = sentiment.score_sentiment(data.withColumn("text", F.upper("text")), fitted)
        found = {row.block_id: row for row in sentiment.score_sentiment(data, fitted).collect()}
        assert {row.block_id: row.p_positive for row in loud.collect()} == {i: row.p_positive for i, row in found.items()}
        return found

    first = chances(rows, 2)
    assert len({(row.text, row.held_out, row.p_positive) for row in first.values()}) == len(set(texts))
    changed = [(i, text, 5.0 if first[i].held_out else rating) for i, text, rating in rows]
    second = chances(changed, 5)
    assert all(abs(first[i].p_positive - second[i].p_positive) < 1e-6 for i in first)
