"""Streaming essay scoring with a saved classifier."""

from pyspark.sql import DataFrame

from modelyard.models.authorship import AuthorshipClassifier


def score_essays(
    essays: DataFrame, classifier: AuthorshipClassifier, state_dir: str
) -> DataFrame:
    """Score all available essays in the stream and return the full ``scores`` table.

    The classifier is not refitted, so scoring is stateless and needs no shuffle. The file sink commits each
    micro-batch together with its progress, giving exactly-once output across restarts.
    """
    scores = classifier.transform(essays.select("essay_id", "text"))
    writer = scores.writeStream.format("parquet").option(
        "checkpointLocation", f"{state_dir}/checkpoint"
    )
    writer.trigger(availableNow=True).start(f"{state_dir}/scores").awaitTermination()
    return essays.sparkSession.read.schema(scores.schema).parquet(f"{state_dir}/scores")
