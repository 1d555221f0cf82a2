"""Per-activity analyses of dates, places, targets and costs of a plan year."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..config import COST_PART_EXTRA, COST_PART_PREFIX, FUNDING_COLUMNS, OPTIONAL_COLUMNS
from ..functions.numeric import clean, skipping_sum, strict_sum, sum_skipping
from ..functions.text import is_four_digit_year, match_key, trim_space
from ..operators import intervals as iv
from ..operators.calendar import calendar_cells, calendar_spine, week_marks
from ..operators.codes import activity_codes
from ..operators.labels import label_with_ordinal
from ..operators.numbering import null_safe_join
from ..operators.places import geo_target_matrix
from ..operators.summaries import append_total
from ..operators.versions import children_of, current_versions, plan_rows, replaced_uuids
from ..sources.tables import PlanTables, conform_schema, nan_to_null_all


def interval_days(tables: PlanTables) -> DataFrame:
    return iv.expand_days(tables.datas).select("_index", "_parent_index", "day")


def merged_intervals(tables: PlanTables) -> DataFrame:
    return iv.merge_intervals(tables.datas).select("_parent_index", "seq", "data_inicio", "data_fim", "n_intervals")


def overlapping_intervals(tables: PlanTables) -> DataFrame:
    return iv.overlapping_pairs(tables.datas)


def activity_active_days(tables: PlanTables) -> DataFrame:
    return iv.active_days(tables.datas)


def missing_dates_activities(tables: PlanTables, year: str) -> DataFrame:
    """Plan rows without a valid interval: 'no_dates' without children, else 'only_invalid'."""
    plan = plan_rows(tables.submissions, year)
    kids = children_of(tables.datas, plan).groupBy("_parent_index").agg(
        F.max(F.when(iv.is_valid(), 1).otherwise(0)).alias("__valid")
    )
    joined = plan.select("_index", "responsavel_programa").join(
        kids.withColumnRenamed("_parent_index", "_index"), "_index", "left"
    )
    return joined.where(F.coalesce(F.col("__valid"), F.lit(0)) == 0).select(
        "_index", "responsavel_programa", F.when(F.col("__valid").isNull(), "no_dates").otherwise("only_invalid").alias("reason")
    )


def activity_week_marks(tables: PlanTables, year: str) -> DataFrame:
    plan = plan_rows(tables.submissions, year)
    marks = week_marks(children_of(tables.datas, plan), int(year))
    return marks.select(F.col("_parent_index").alias("_index"), "bucket")


def calendar_grid(tables: PlanTables, year: str) -> DataFrame:
    plan = plan_rows(tables.submissions, year)
    return calendar_cells(children_of(tables.datas, plan), plan, int(year))


def total_duration(tables: PlanTables, year: str) -> DataFrame:
    plan = plan_rows(tables.submissions, year)
    return iv.total_duration(children_of(tables.datas, plan)).select(F.col("_parent_index").alias("_index"), "duracao_dias")


def geo_target_grid(tables: PlanTables, year: str) -> DataFrame:
    plan = plan_rows(tables.submissions, year)
    return geo_target_matrix(children_of(tables.geography, plan), plan)


def weekly_activity_load(tables: PlanTables, year: str) -> DataFrame:
    """Distinct marked sub-activities per (bucket, programme code)."""
    plan = plan_rows(tables.submissions, year)
    marks = activity_week_marks(tables, year).join(plan.select("_index", "responsavel_programa"), "_index")
    spine = calendar_spine(tables.spark, int(year)).select("bucket", "ordinal")
    counts = marks.groupBy("bucket", "responsavel_programa").agg(F.count(F.lit(1)).alias("n_activities"))
    return counts.join(F.broadcast(spine), "bucket").select("bucket", F.col("ordinal").cast("int"), "responsavel_programa", "n_activities")


def monthly_activity_load(tables: PlanTables, year: str) -> DataFrame:
    """Per (month, programme code): distinct contributing sub-activities and days in the month."""
    y = int(year)
    plan = plan_rows(tables.submissions, year)
    s, e = F.col(iv.START), F.col(iv.END)
    valid = iv.valid_intervals(children_of(tables.datas, plan))
    m_lo = F.greatest(F.trunc(s, "month"), F.lit(_dt.date(y, 1, 1)))
    m_hi = F.least(F.trunc(e, "month"), F.lit(_dt.date(y, 12, 1)))
    months = valid.where(m_lo <= m_hi).withColumn("__m", F.explode(F.sequence(m_lo, m_hi, F.expr("INTERVAL 1 MONTH"))))
    months = months.withColumn("__d", iv.clipped_days(s, e, F.col("__m"), F.last_day("__m"))).where(F.col("__d") > 0)
    withprog = months.join(plan.select(F.col("_index").alias("_parent_index"), "responsavel_programa"), "_parent_index")
    per_parent = withprog.groupBy(F.month("__m").cast("int").alias("mes_num"), "responsavel_programa", "_parent_index").agg(
        F.sum("__d").alias("__d")
    )
    return per_parent.groupBy("mes_num", "responsavel_programa").agg(
        F.count(F.lit(1)).alias("n_activities"), F.sum("__d").cast("bigint").alias("dias")
    )


def plan_year_comparison(tables: PlanTables, year: str) -> DataFrame:
    """Per programme code: count and cost this year against the year before."""
    this, prev = str(int(year)), str(int(year) - 1)
    cur = current_versions(tables.submissions).where(F.col("ano_subactividade").isin(this, prev))
    is_this = F.col("ano_subactividade") == this
    is_prev = F.col("ano_subactividade") == prev
    cost = clean("calc_custo_total")
    agg = cur.groupBy("responsavel_programa").agg(
        F.sum(F.when(is_this, 1).otherwise(0)).cast("bigint").alias("n_ano"),
        F.sum(F.when(is_prev, 1).otherwise(0)).cast("bigint").alias("n_anterior"),
        F.coalesce(F.sum(F.when(is_this, cost)), F.lit(0.0)).alias("custo_ano"),
        F.coalesce(F.sum(F.when(is_prev, cost)), F.lit(0.0)).alias("custo_anterior"),
    )
    return agg.withColumns(
        {
            "variacao": F.col("custo_ano") - F.col("custo_anterior"),
            "razao": F.when(F.col("custo_anterior") != 0, F.col("custo_ano") / F.col("custo_anterior")),
        }
    )


def action_rollup(tables: PlanTables, year: str, prefix: str) -> DataFrame:
    """Per strategic action of a programme: its code, sub-activities, cost and targets."""
    coded = activity_codes(plan_rows(tables.submissions, year), tables.choices, prefix)
    return coded.groupBy("codigo_actividade", "responsavel_programa", "accao_estrategica_descricao").agg(
        F.count(F.lit(1)).alias("n"), sum_skipping("calc_custo_total").alias("custo"), sum_skipping("subactividade_meta").alias("meta")
    )


def quarterly_target_check(tables: PlanTables, year: str, tolerance: float = 1e-9) -> DataFrame:
    """Plan rows whose quarterly targets are incomplete or do not add up."""
    plan = plan_rows(tables.submissions, year)
    quarters = [f"subactividade_meta_tri_{q}" for q in range(1, 5)]
    meta = clean("subactividade_meta")
    missing = meta.isNull()
    for q in quarters:
        missing = missing | clean(q).isNull()
    total = skipping_sum(quarters)
    status = F.when(missing, F.lit("incomplete")).when(F.abs(total - meta) > tolerance, F.lit("mismatch"))
    return plan.select("_index", meta.alias("subactividade_meta"), total.alias("soma_trimestres"), status.alias("status")).where(
        F.col("status").isNotNull()
    )


def beneficiary_reach(tables: PlanTables, year: str) -> DataFrame:
    plan = plan_rows(tables.submissions, year)
    return plan.groupBy(match_key("subactividade_beneficiario").alias("grupo")).agg(
        F.count(F.lit(1)).alias("n_activities"),
        sum_skipping("subactividade_meta").alias("meta_total"),
        F.count_distinct("subactividade_beneficiario").alias("n_variantes"),
    )


def place_targets_by_place(tables: PlanTables, year: str) -> DataFrame:
    plan = plan_rows(tables.submissions, year)
    geo = children_of(tables.geography, plan)
    return geo.groupBy(match_key("geo_nome_geo_label").alias("place")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("_parent_index").alias("n_parents"),
        sum_skipping("meta_geo").alias("meta_total"),
        F.count_distinct("geo_nome_geo_label").alias("n_variantes"),
    )


def duplicate_subactivities(tables: PlanTables, year: str) -> DataFrame:
    """Plan rows sharing programme and normalised title with another plan row."""
    plan = plan_rows(tables.submissions, year).where(F.col("subactividade_titulo").isNotNull())
    keyed = plan.select("_index", "responsavel_programa", match_key("subactividade_titulo").alias("titulo_norm"))
    groups = keyed.groupBy("responsavel_programa", "titulo_norm").agg(
        F.count(F.lit(1)).alias("group_size"), F.min("_index").alias("first_index")
    ).where(F.col("group_size") >= 2)
    return null_safe_join(keyed, groups, ["responsavel_programa", "titulo_norm"], "inner").select(
        "_index", "responsavel_programa", "titulo_norm", "group_size", "first_index"
    )


def split_actions(tables: PlanTables, year: str, prefix: str) -> DataFrame:
    """Strategic actions of a programme that differ in case or spacing only, with the spelling most used."""
    action = "accao_estrategica_descricao"
    coded = activity_codes(plan_rows(tables.submissions, year).where(F.col(action).isNotNull()), tables.choices, prefix)
    texts = coded.groupBy("responsavel_programa", action, "codigo_actividade").agg(F.count(F.lit(1)).alias("n"))
    groups = texts.groupBy("responsavel_programa", match_key(action).alias("accao_norm")).agg(
        F.min_by(action, F.struct(-F.col("n"), F.col(action))).alias("accao_sugerida"),
        F.count(F.lit(1)).alias("n_variantes"),
        F.sum("n").alias("n_activities"),
        F.array_join(F.array_sort(F.collect_set("codigo_actividade")), ", ").alias("codigos"),
    )
    return groups.where(F.col("n_variantes") >= 2)


def monthly_cash_need(tables: PlanTables, year: str) -> DataFrame:
    """Cost and state-budget share per programme and month, spread evenly over each sub-activity's active days.

    Sub-activities without active days are summed under a null month.
    """
    plan = plan_rows(tables.submissions, year).select("_index", "responsavel_programa", "calc_custo_total", "financiamento_oe")
    first, last = (F.lit(_dt.date(int(year), *day)) for day in ((1, 1), (12, 31)))
    inside = iv.valid_intervals(children_of(tables.datas, plan)).where((F.col(iv.START) <= last) & (F.col(iv.END) >= first))
    clipped = inside.withColumns({iv.START: F.greatest(iv.START, first), iv.END: F.least(iv.END, last)})
    runs = iv.merge_intervals(clipped).select("_parent_index", "data_inicio", "data_fim")
    months = runs.withColumn("mes", F.explode(F.sequence(F.trunc("data_inicio", "month"), "data_fim", F.expr("interval 1 month"))))
    days = F.datediff(F.least("data_fim", F.last_day("mes")), F.greatest("data_inicio", "mes")) + 1
    per_month = months.groupBy("_parent_index", F.month("mes").alias("mes_num")).agg(F.sum(days).alias("days"))
    active = per_month.groupBy(F.col("_parent_index").alias("_index")).agg(
        F.sum("days").alias("all_days"), F.collect_list(F.struct("mes_num", "days")).alias("months")
    )
    spread = plan.join(active, "_index", "left").select("*", F.explode_outer("months").alias("m"))
    share = F.coalesce(F.col("m.days") / F.col("all_days"), F.lit(1.0))
    return spread.groupBy("m.mes_num", "responsavel_programa").agg(
        F.count(F.lit(1)).alias("n_activities"),
        sum_skipping(clean("calc_custo_total") * share).alias("custo"),
        sum_skipping(clean("financiamento_oe") * share).alias("oe"),
    )


def validation_status_summary(tables: PlanTables) -> DataFrame:
    return current_versions(tables.submissions).groupBy("responsavel_programa", "_validation_status").agg(
        F.count(F.lit(1)).alias("n")
    )


def programme_funding_gap(tables: PlanTables) -> DataFrame:
    cur = current_versions(tables.submissions).where(is_four_digit_year("ano_subactividade"))
    agg = cur.groupBy(trim_space("ano_subactividade").alias("ano"), "responsavel_programa").agg(
        F.count(F.lit(1)).alias("n"),
        sum_skipping("calc_custo_total").alias("custo"),
        sum_skipping("calc_financiamento").alias("financiamento"),
        sum_skipping("calc_financiamento_lacuna").alias("lacuna"),
    )
    return agg.withColumn("gap_share", F.when(F.col("custo") != 0, F.col("lacuna") / F.col("custo")))


def submission_timeliness(tables: PlanTables) -> DataFrame:
    cur = current_versions(tables.submissions).where(is_four_digit_year("ano_subactividade"))
    y = trim_space("ano_subactividade")
    start = F.make_timestamp_ntz(y.cast("int"), F.lit(1), F.lit(1), F.lit(0), F.lit(0), F.lit(0))
    end = F.make_timestamp_ntz(y.cast("int") + 1, F.lit(1), F.lit(1), F.lit(0), F.lit(0), F.lit(0))
    t = F.col("_submission_time")
    timing = F.when(t < start, "before_year").when(t < end, "in_year").otherwise("after_year")
    return cur.groupBy(y.alias("ano"), "responsavel_programa", timing.alias("timing")).agg(F.count(F.lit(1)).alias("n"))


def submitter_activity(tables: PlanTables) -> DataFrame:
    subs = tables.submissions
    replaced = replaced_uuids(subs)
    flagged = subs.join(replaced, subs["_uuid"] == replaced["__replaced"], "left")
    return flagged.groupBy("_submitted_by").agg(
        F.count(F.lit(1)).alias("n_versions"),
        F.count("meta_deprecated_id").alias("n_edits"),
        F.sum(F.when(F.col("__replaced").isNull(), 1).otherwise(0)).cast("bigint").alias("n_current"),
        F.min("_submission_time").alias("first_time"),
        F.max("_submission_time").alias("last_time"),
    )


def cost_part_columns(df: DataFrame) -> list[str]:
    return [c for c in df.columns if c.startswith(COST_PART_PREFIX)] + [c for c in COST_PART_EXTRA if c in df.columns]


def recompute_budget(submissions: DataFrame) -> DataFrame:
    """Cost as the null- and NaN-skipping sum of its parts; gap as cost minus funding."""
    parts = cost_part_columns(submissions)
    cost = skipping_sum(parts)
    return submissions.withColumns(
        {"calc_custo_total": cost, "calc_financiamento_lacuna": cost - clean("calc_financiamento")}
    )


def recomputed_cost_summary(tables: PlanTables, year: str) -> DataFrame:
    """Cost and gap per programme as the form calculated them and as recomputed, with a total row."""
    field, names = "responsavel_programa", {"calc_custo_total": "custo", "calc_financiamento_lacuna": "lacuna"}
    plan = plan_rows(tables.submissions, year)
    both = recompute_budget(plan.withColumns({f"form_{c}": F.col(c) for c in names}))
    labelled = label_with_ordinal(both, tables.choices, field, "__label", "__ord")
    sums = {f"{name}_{kind}": sum_skipping(prefix + c) for c, name in names.items() for kind, prefix in (("formulario", "form_"), ("recalculado", ""))}
    sums["lacuna_recalculada"] = sums.pop("lacuna_recalculado")
    summary = labelled.groupBy(F.col("__label").alias(field)).agg(
        F.count(F.lit(1)).alias("n"), F.min("__ord").alias("__ord"), *[c.alias(name) for name, c in sums.items()]
    )
    order = [F.desc("custo_recalculado"), F.col(field).isNull(), F.asc_nulls_last("__ord"), F.asc_nulls_last(field)]
    return append_total(summary, field, ["n"], list(sums), order)


def funding_reconciliation(tables: PlanTables) -> DataFrame:
    cur = current_versions(tables.submissions)
    parts = cost_part_columns(cur)
    soma = strict_sum(FUNDING_COLUMNS)
    recalc = skipping_sum(parts)
    return cur.select(
        "_index",
        soma.alias("financiamento_soma"),
        (clean("calc_financiamento") - soma).alias("diferenca_financiamento"),
        recalc.alias("custo_recalculado"),
        (clean("calc_custo_total") - recalc).alias("diferenca_custo"),
    )


def conform_submissions(submissions: DataFrame) -> DataFrame:
    """All columns, NaN as null, and the optional form columns added when absent."""
    return conform_schema(nan_to_null_all(submissions), OPTIONAL_COLUMNS)


def unfunded_activities(tables: PlanTables, year: str) -> DataFrame:
    plan = plan_rows(tables.submissions, year)
    no_own = None
    for c in FUNDING_COLUMNS:
        part = F.coalesce(clean(c), F.lit(0.0)) == 0
        no_own = part if no_own is None else no_own & part
    funded_kids = children_of(tables.funding, plan).where(clean("financiamento_outro") > 0).select(
        F.col("_parent_index").alias("_index")
    )
    rows = plan.where((clean("calc_custo_total") > 0) & no_own).join(funded_kids, "_index", "left_anti")
    return rows.select("_index", "responsavel_programa", clean("calc_custo_total").alias("calc_custo_total"))
