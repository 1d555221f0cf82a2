"""Data-quality reports and version analyses of the submissions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..config import CODED_FIELDS
from ..functions.text import trim_space
from ..operators.codes import activity_codes
from ..operators.intervals import END, START
from ..operators.versions import plan_as_of, resolve_edit_chains

CALCULATED = ("calc_financiamento", "calc_custo_total", "calc_financiamento_lacuna")


def _coded_values(submissions: DataFrame, fields=CODED_FIELDS) -> DataFrame:
    """``(_index, field, code)`` for every non-null coded value present."""
    present = [f for f in fields if f in submissions.columns]
    stacked = F.explode(F.array(*[F.struct(F.lit(f).alias("field"), F.col(f).cast("string").alias("code")) for f in present]))
    return submissions.select("_index", stacked.alias("__v")).select("_index", "__v.*").where(F.col("code").isNotNull())


def validate_submissions(submissions, choices, catalogue, datas, funding) -> DataFrame:
    """One row per (version, issue, field) found; ``field`` names the column for
    per-column issues and is null otherwise."""
    year = F.col("ano_subactividade")
    trimmed = trim_space(year)
    four = trimmed.rlike(r"^[0-9]{4}$")
    year_issues = submissions.select(
        "_index",
        F.when(year.isNull() | ~four, F.lit("year_missing")).when(year != trimmed, F.lit("year_padded")).alias("issue"),
        F.lit(None).cast("string").alias("field"),
    ).where(F.col("issue").isNotNull())
    known = choices.select("field", "code").distinct()
    coded = _coded_values(submissions)
    unknown = coded.join(known, ["field", "code"], "left_anti").select("_index", F.lit("unknown_code").alias("issue"), "field")
    forms = catalogue.select(F.col("uid").alias("form_uid")).distinct()
    unknown_form = submissions.join(forms, "form_uid", "left_anti").select(
        "_index", F.lit("unknown_form").alias("issue"), F.lit(None).cast("string").alias("field")
    )
    nan_rows = submissions.select(
        "_index",
        F.explode(F.array(*[F.when(F.isnan(F.col(c)), F.lit(c)) for c in CALCULATED if c in submissions.columns])).alias("field"),
    ).where(F.col("field").isNotNull()).select("_index", F.lit("calc_nan").alias("issue"), "field")
    s, e = F.col(START), F.col(END)
    interval_issues = datas.select(
        F.col("_parent_index").alias("_index"),
        F.explode(
            F.array(
                F.when(s.isNull() | e.isNull(), F.lit("interval_open")),
                F.when(e < s, F.lit("interval_reversed")),
            )
        ).alias("issue"),
    ).where(F.col("issue").isNotNull()).select("_index", "issue", F.lit(None).cast("string").alias("field"))
    negative = funding.where(F.col("financiamento_outro") < 0).select(
        F.col("_parent_index").alias("_index"), F.lit("negative_amount").alias("issue"), F.lit(None).cast("string").alias("field")
    )
    versions = submissions.select(F.col("_index").alias("__i"))
    child_issues = interval_issues.unionByName(negative)
    child_issues = child_issues.join(versions, child_issues["_index"] == versions["__i"], "left_semi")
    return (
        year_issues.unionByName(unknown)
        .unionByName(unknown_form)
        .unionByName(nan_rows)
        .unionByName(child_issues)
        .distinct()
    )


def choice_coverage(submissions: DataFrame, choices: DataFrame) -> DataFrame:
    """Per coded field and distinct value: rows holding it and whether a label exists."""
    counts = _coded_values(submissions).groupBy("field", "code").agg(F.count(F.lit(1)).alias("n_rows"))
    known = choices.select("field", "code").distinct().withColumn("has_label", F.lit(True))
    return counts.join(known, ["field", "code"], "left").select(
        "field", "code", "n_rows", F.coalesce("has_label", F.lit(False)).alias("has_label")
    )


def select_form_submissions(submissions: DataFrame, catalogue: DataFrame, name: str) -> DataFrame:
    """Submissions of the catalogue's first form (smallest position) with exactly ``name``."""
    chosen = catalogue.where(F.col("name") == F.lit(name)).agg(
        F.min_by(F.struct("uid", "position"), F.col("position")).alias("__f")
    ).select(F.col("__f.uid").alias("form_uid"), F.col("__f.position").alias("position")).where(F.col("form_uid").isNotNull())
    return submissions.join(F.broadcast(chosen), "form_uid").select("_index", "form_uid", "position")


def code_changes(submissions, choices, t1, t2, year: str, prefix: str) -> DataFrame:
    """Chains whose sub-activity code differs between the plan as of ``t1`` and as of ``t2``."""
    chains = resolve_edit_chains(submissions)

    def coded_at(t, suffix):
        current = plan_as_of(submissions, t, chains).select("chain_uuid", "_index")
        rows = submissions.join(current, "_index").where(F.col("ano_subactividade") == F.lit(str(year)))
        coded = activity_codes(rows, choices, prefix)
        return coded.select("chain_uuid", F.col("codigo_subactividade").alias(f"code_{suffix}"))

    a, b = coded_at(t1, "t1"), coded_at(t2, "t2")
    both = a.join(b, "chain_uuid", "full")
    return both.where(~F.col("code_t1").eqNullSafe(F.col("code_t2"))).select("chain_uuid", "code_t1", "code_t2")


def approx_distinct_submitters(submissions: DataFrame, lg_k: int = 14) -> DataFrame:
    """Per programme code: exact rows and a mergeable HLL sketch estimate of distinct submitters."""
    return submissions.groupBy("responsavel_programa").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.round(F.hll_sketch_estimate(F.hll_sketch_agg("_submitted_by", lg_k))).cast("bigint").alias("n_submitters"),
    ).fillna({"n_submitters": 0})


def approx_cost_quantiles(plan: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per activity type code: exact count and approximate 50th, 90th, 99th cost percentiles."""
    cost = F.col("calc_custo_total")
    rows = plan.where(cost.isNotNull() & ~F.isnan(cost))
    q = F.percentile_approx(cost, [0.5, 0.9, 0.99], accuracy)
    return rows.groupBy("subactividade_tipo").agg(F.count(F.lit(1)).alias("n"), q.alias("__q")).select(
        "subactividade_tipo", "n", F.col("__q")[0].alias("p50"), F.col("__q")[1].alias("p90"), F.col("__q")[2].alias("p99")
    )


def approx_median_start(plan: DataFrame, datas: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per programme code: approximate median start date of its implementation intervals."""
    starts = datas.where(F.col(START).isNotNull()).join(
        plan.select(F.col("_index").alias("_parent_index"), "responsavel_programa"), "_parent_index"
    )
    return starts.groupBy("responsavel_programa").agg(
        F.count(F.lit(1)).alias("n"), F.percentile_approx(F.col(START), 0.5, accuracy).alias("median_start")
    )
