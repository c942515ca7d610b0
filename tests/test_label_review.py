"""The list of doubtful labels."""

from pyspark.sql import functions as F

from sparkclassify.plans import comments, label_review
from sparkclassify.sources.scratch import fresh_folder
from sparkclassify.sources.tables import COMMENT_LABELS


def test_wrong_labels_lead_the_review(spark, tmp_path):
    """Made-up comments: every rude one is toxic but one, and one friendly comment is toxic."""
    rows = []
    for k in range(120):
        rude = k % 3 == 0
        toxic = rude if k not in (30, 31) else not rude
        text = f"you awful awful fool {k}" if rude else f"Thanks for the kind edit {k}"
        rows.append((f"{k:016x}", text, *[int(toxic)] + [0] * 5))
    columns = ", ".join(f"{c} int" for c in COMMENT_LABELS)
    spark.createDataFrame(rows, f"id string, comment_text string, {columns}").write.parquet(f"{tmp_path}/talk_comments.parquet")
    review = label_review.label_error_review_job(spark, str(tmp_path), n=5).collect()
    toxic = {(r.actual, r["rank"]): r for r in review if r.label == "toxic"}
    assert int(toxic[0, 1].id, 16) == 30 and int(toxic[1, 1].id, 16) == 31 and len(toxic) == 10
    assert toxic[0, 1].comment_text == "you awful awful fool 30" and toxic[0, 1].doubt > toxic[0, 2].doubt
    # No comment has any other label, so every model is sure, and ties go by id.
    assert [(r.doubt, int(r.id, 16)) for r in sorted(review, key=lambda r: r["rank"]) if r.label == "threat"] == [
        (0.0, k) for k in range(5)]


def test_doubt_is_the_opposite_probability_of_a_model_of_the_other_parts(spark, tiny_dir):
    valid = comments.valid_comments(spark, tiny_dir).cache()
    mine = label_review.review_part(F.col("id")) == 2
    fitted = comments.fit_text_models(valid.where(~mine), ["toxic"], n_cap=None)
    want = {r.id: abs(r.actual - r.probability) for r in fitted.score(valid.where(mine), actual=True).collect()}
    found = label_review.label_doubts(valid, fresh_folder(spark, "doubts")).where("label = 'toxic'").where(mine).collect()
    assert len(found) == len(want) and all(abs(r.doubt - want[r.id]) < 1e-5 for r in found)
