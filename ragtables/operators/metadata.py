"""Analytics over the stored metadata of collection records."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ragtables.functions.qa import META_KEY_NAMES, decode_list, is_json_list, meta, restore_record
from ragtables.functions.text import strip
from ragtables.session import scratch_path

LIST_KEYS = ("labels", "meshes", "contexts")


def decoded_lists(state: DataFrame) -> DataFrame:
    """contexts, labels and meshes of every stored record, decoded into lists."""
    return state.select("collection", "id",
                        *[decode_list(meta("metadata", k), k).alias(k)
                          for k in ("contexts", "labels", "meshes")])


def restored_records(state: DataFrame) -> DataFrame:
    """The nine-field QA record of every stored record, rebuilt from its metadata."""
    return state.select("collection", "id", *restore_record("metadata"))


def key_coverage(state: DataFrame) -> DataFrame:
    """Per collection and metadata key: records missing it, empty, or in legacy encoding."""
    entries = F.array(*[F.struct(F.lit(k).alias("meta_key"), meta("metadata", k).alias("v"))
                        for k in META_KEY_NAMES])
    e = state.select("collection", F.inline(entries))
    present = F.col("v").isNotNull()
    empty = present & (strip("v") == "")
    legacy = (present & ~empty & F.col("meta_key").isin(*LIST_KEYS) & ~is_json_list(F.col("v")))
    return (e.groupBy("collection", "meta_key")
            .agg(F.count_if(~present).alias("n_missing"),
                 F.count_if(empty).alias("n_empty"),
                 F.count_if(legacy).alias("n_legacy")))


def mesh_terms(state: DataFrame) -> DataFrame:
    """MeSH terms per collection by the number of records carrying them, ranked."""
    terms = (decoded_lists(state)
             .select("collection", "id", F.explode(F.array_distinct(
                 F.filter(F.transform("meshes", strip), lambda t: t != ""))).alias("term")))
    counts = terms.groupBy("collection", "term").agg(F.count(F.lit(1)).alias("n_records"))
    # A busy collection's terms are ranked in many tasks: ranges in rank order are stored, then numbered on
    # from the sizes of those before them.
    path = scratch_path(state.sparkSession, "mesh_terms")
    (counts.repartitionByRange("collection", F.desc("n_records"), "term").withColumn("part", F.spark_partition_id())
     .write.parquet(path))
    ranges = state.sparkSession.read.parquet(path)
    before = Window.partitionBy("collection").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (ranges.groupBy("collection", "part").agg(F.count("*").alias("n"))
              .select("collection", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start")))
    within = Window.partitionBy("collection", "part").orderBy(F.desc("n_records"), "term")
    return (ranges.withColumn("n", F.row_number().over(within)).join(starts, ["collection", "part"])
            .select("collection", "term", "n_records", (F.col("start") + F.col("n")).cast("int").alias("rank")))


def decisions(state: DataFrame) -> DataFrame:
    """Stored records per collection, final decision (lower-cased) and year."""
    rec = restored_records(state)
    return (rec.select("collection", F.lower(strip("final_decision")).alias("final_decision"),
                       strip("YEAR").alias("year"))
            .groupBy("collection", "final_decision", "year")
            .agg(F.count(F.lit(1)).alias("n_records")))


def label_sections(state: DataFrame) -> DataFrame:
    """Context section labels per collection: occurrences and records holding them."""
    labels = (decoded_lists(state)
              .select("collection", "id", F.explode("labels").alias("label"))
              .select("collection", "id", strip(F.upper("label")).alias("label"))
              .where(F.col("label") != ""))
    return (labels.groupBy("collection", "label")
            .agg(F.count(F.lit(1)).alias("n_occurrences"),
                 F.count_distinct("id").alias("n_records")))


ANSWERS = ("yes", "no", "maybe")
PREDICTORS = ("reasoning_required_pred", "reasoning_free_pred")


def prediction_scores(records: DataFrame) -> DataFrame:
    """Accuracy and macro F1 of the stored predictions against the final decisions.

    ``records`` holds restored QA records. A record counts for a predictor if its prediction and its
    decision are both yes, no or maybe, in any case and with outer white space. F1 is averaged over the
    answers that occur on either side.
    """
    both = records.select("collection", F.lower(strip("final_decision")).alias("due"), F.explode(F.array(*(
        F.struct(F.lit(p).alias("predictor"), F.lower(strip(p)).alias("said")) for p in PREDICTORS))).alias("p"))
    rows = both.select("collection", "due", "p.*").withColumn("scored", F.col("due").isin(*ANSWERS) & F.col("said").isin(*ANSWERS))
    counts = []
    for a in ANSWERS:
        hit, named = (F.col("due") == a) & (F.col("said") == a), (F.col("due") == a).cast("int") + (F.col("said") == a).cast("int")
        counts += [F.count_if(F.col("scored") & hit).alias(f"hit_{a}"), F.sum(F.when(F.col("scored"), named).otherwise(0)).alias(f"named_{a}")]
    scores = F.array(*(F.when(F.col(f"named_{a}") > 0, 2 * F.col(f"hit_{a}") / F.col(f"named_{a}")) for a in ANSWERS))
    known = F.filter(scores, lambda x: x.isNotNull())
    return (rows.groupBy("collection", "predictor").agg(F.count_if("scored").alias("n_scored"), F.count_if(~F.col("scored")).alias("n_unscored"), *counts)
            .where("n_scored > 0")
            .select("collection", "predictor", "n_scored", "n_unscored",
                    (sum((F.col(f"hit_{a}") for a in ANSWERS), F.lit(0)) / F.col("n_scored")).alias("accuracy"),
                    (F.aggregate(known, F.lit(0.0), lambda a, x: a + x) / F.size(known)).alias("macro_f1")))
