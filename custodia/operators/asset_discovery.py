"""Finding assets that probably hold personal data among those that nobody has classified.

A logistic regression learns from the classified assets what sets personal ones apart: the words of
their names, their type, and how the log shows them being used (actions, and the words of the
statements run on them, among them the columns that they name). An asset's own classification is
never an input to its score.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from custodia.session import materialize

PERSONAL = "personal"
KEPT_OUT = 5          # classified assets whose id this divides judge the model instead of teaching it
MIN_ASSETS = 5        # assets that must share a trait for it to count
OFTEN = 0.1           # share of an asset's records from which a word counts as typical of its use
FEATURES = 1 << 12
PENALTY = 0.02
ASSET_IN_LOG = ["server_instance_name", "database_name", "object_id"]


def _words(text: Column) -> Column:
    return F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}_]+"), lambda w: F.length(w) > 1)


def _tagged(tag: str, words: Column) -> Column:
    return F.transform(words, lambda w: F.concat(F.lit(f"{tag} "), w))


def asset_traits(assets: DataFrame, log: DataFrame) -> DataFrame:
    """``asset_id, trait``: what is known of each asset, as short texts.

    The log is reduced to counts of words for each asset before anything is shuffled in full, and each word
    counts once for a record."""
    used = F.array_distinct(F.concat(_tagged("use", _words(F.col("statement"))), F.array(F.concat(F.lit("action "), "action_id")),
                                     F.array(F.lit(""))))
    counts = (log.filter(F.col("object_id").isNotNull()).select(*ASSET_IN_LOG, F.explode(used).alias("trait"))
              .filter(F.col("trait").isNotNull()).groupBy(*ASSET_IN_LOG, "trait").count())
    records = counts.filter(F.col("trait") == "").select(*ASSET_IN_LOG, F.col("count").alias("records"))
    typical = (counts.filter(F.col("trait") != "").join(records, ASSET_IN_LOG)
               .filter(F.col("count") >= OFTEN * F.col("records"))
               .join(assets.select("asset_id", *ASSET_IN_LOG), ASSET_IN_LOG).select("asset_id", "trait"))
    # Underscores join the words of a name; what a name is made of tells more than the whole.
    named = F.concat(_tagged("name", F.filter(F.split(F.lower("object_name"), r"[^\p{L}]+"), lambda w: w != "")),
                     *[F.array(F.concat(F.lit(f"{c} "), F.coalesce(c, F.lit("")))) for c in ("database_name", "schema_name", "object_type")])
    return assets.select("asset_id", F.explode(named).alias("trait")).unionByName(typical).distinct()


def discover_personal(assets: DataFrame, log: DataFrame) -> DataFrame:
    """``asset_id, sensitivity, personal_probability, is_personal`` of every asset not learned from: those
    without a classification, and the classified ones whose id ``KEPT_OUT`` divides, which show how well the
    scores can be trusted.

    Where the assets to learn from are all personal or all not, that is everyone's score; with none to learn
    from it is 0.
    """
    teaches = F.col("sensitivity").isNotNull() & (F.col("asset_id") % KEPT_OUT != 0)
    # Written once: the steps below and the rounds of the regression would each read the log and broadcast
    # the assets again.
    traits = materialize(asset_traits(assets, log), "asset-traits")
    common = traits.groupBy("trait").count().filter(F.col("count") >= MIN_ASSETS).select("trait")
    known = traits.join(common, "trait", "left_semi").groupBy("asset_id").agg(F.array_sort(F.collect_set("trait")).alias("traits"))
    rows = (assets.select("asset_id", "sensitivity").join(known, "asset_id", "left")
            .withColumn("traits", F.coalesce("traits", F.array().cast("array<string>")))
            .withColumn("label", F.coalesce(F.col("sensitivity") == PERSONAL, F.lit(False)).cast("double")))
    rows = materialize(rows, "asset-lessons")
    rows = HashingTF(inputCol="traits", outputCol="features", numFeatures=FEATURES, binary=True).transform(rows)
    lessons = rows.filter(teaches).select("label", "features").persist()
    both = lessons.agg(F.min("label").alias("low"), F.max("label").alias("high")).first()
    asked = rows.filter(~teaches)
    if both.low == both.high:
        score = F.lit(both.low or 0.0)
    else:
        model = LogisticRegression(regParam=PENALTY, standardization=False, maxIter=50).fit(lessons)
        asked, score = model.transform(asked), vector_to_array("probability")[1]
    lessons.unpersist()
    # Rounding hides the last digits, which depend on the order in which tasks finish.
    return (asked.withColumn("personal_probability", F.round(score, 6))
            .select("asset_id", "sensitivity", "personal_probability", (F.col("personal_probability") >= 0.5).alias("is_personal")))
