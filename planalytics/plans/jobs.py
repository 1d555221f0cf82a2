"""One function per query: ``job(spark, folder)`` reads the tables stored in
``folder`` and returns the query's DataFrame with its documented columns.

Defaults: plan year '2026', code prefix 'PLAN'. Jobs that publish or ingest
write under ``root`` and return what they wrote, read back. A later run with
the same ``root`` continues there: it replaces a published stamp, adds to a
state or resumes a stream. Without one, a run gets a fresh folder under the
session's shared folder (``spark.checkpoint.dir``).
"""

from __future__ import annotations

import datetime as _dt

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import DEFAULT_CODE_PREFIX, DEFAULT_FORM_NAME, DEFAULT_SNAPSHOT_PREFIX, DEFAULT_YEAR, LATE_DELIVERY_HOURS
from ..functions.dates import year_buckets
from ..operators import versions as V
from ..operators.calendar import spread_cells
from ..session import new_run_id, run_folder
from ..sources import payloads as P
from ..sources.commits import commit
from ..sources.snapshots import prepare_snapshot, snapshot_rows, write_snapshot
from ..sources.store import read_latest, write_version
from ..sources.tables import PlanTables
from ..streaming import ingest as S
from ..streaming import plan_state as PS
from . import activities as A
from . import annual, dashboard, funding, monthly, quality, refresh, releases, state

YEAR = DEFAULT_YEAR
PREFIX = DEFAULT_CODE_PREFIX


def _t(spark: SparkSession, folder: str) -> PlanTables:
    return PlanTables(spark, folder)


def _plan(spark, folder, year=YEAR):
    return V.plan_rows(_t(spark, folder).submissions, year)


# --- versions -------------------------------------------------------------

def current_submissions(spark: SparkSession, folder: str) -> DataFrame:
    return V.current_versions(_t(spark, folder).submissions).select("_index", "_uuid", "_submission_time")


def resolve_edit_chains(spark: SparkSession, folder: str) -> DataFrame:
    return V.resolve_edit_chains(_t(spark, folder).submissions)


def plan_as_of(spark: SparkSession, folder: str, as_of=_dt.datetime(2026, 3, 31, 23, 59, 59)) -> DataFrame:
    return V.plan_as_of(_t(spark, folder).submissions, as_of)


def select_form_submissions(spark: SparkSession, folder: str, name: str = DEFAULT_FORM_NAME) -> DataFrame:
    t = _t(spark, folder)
    return quality.select_form_submissions(t.submissions, t.catalogue, name)


def code_changes_between_snapshots(
    spark: SparkSession,
    folder: str,
    t1=_dt.datetime(2026, 1, 31, 23, 59, 59),
    t2=_dt.datetime(2026, 6, 30, 23, 59, 59),
    year: str = YEAR,
) -> DataFrame:
    t = _t(spark, folder)
    return quality.code_changes(t.submissions, t.choices, t1, t2, year, PREFIX)


def compare_plan_releases(
    spark: SparkSession, folder: str, d1=_dt.date(2026, 1, 31), d2=_dt.date(2026, 6, 30), year: str = YEAR, root: str | None = None
) -> DataFrame:
    """Publish the plan of two days as dated releases in ``root`` and list what changed between them."""
    t, root = _t(spark, folder), root or run_folder(spark, "releases")
    days = [_dt.date.fromisoformat(str(d)[:10]) for d in (d1, d2)]
    chains = V.resolve_edit_chains(t.submissions)
    for day in days:
        releases.publish_release(t, root, day, year, chains)
    return releases.compare_releases(spark, root, tuple(day.isoformat() for day in days))


def plan_growth_by_month(spark: SparkSession, folder: str, year: str = YEAR) -> DataFrame:
    return releases.plan_growth_by_month(_t(spark, folder), year)


# --- payload ingest ---------------------------------------------------------

def _ingest_to(spark: SparkSession, folder: str, out: str):
    P.write_ingest(_t(spark, folder).payloads, out)
    return read_latest(spark, f"{out}/submissions"), read_latest(spark, f"{out}/children"), read_latest(spark, f"{out}/quarantine")


def ingest_submission_payloads(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Parse deliveries, write the flat, child and quarantine tables, return the flat one."""
    flat, _, _ = _ingest_to(spark, folder, root or run_folder(spark, "ingest"))
    return flat.select(*P.INGEST_COLUMNS)


def payload_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    return P.quarantine(P.parse_deliveries(_t(spark, folder).payloads))


def payload_child_rows(spark: SparkSession, folder: str) -> DataFrame:
    return P.child_rows(P.keep_latest(P.group_fields(P.parse_deliveries(_t(spark, folder).payloads))))


def late_payload_deliveries(spark: SparkSession, folder: str, hours: int = LATE_DELIVERY_HOURS) -> DataFrame:
    flat = P.keep_latest(P.flat_fields(P.parse_deliveries(_t(spark, folder).payloads)))
    # both times are wall-clock times without zone: their plain difference, whatever the session time zone
    delay = F.timestamp_diff("MICROSECOND", F.col("submission_time"), F.col("received_at")) / F.lit(3.6e9)
    return flat.where(F.col("submission_time").isNotNull()).select(
        "_id", "delivery_id", "submission_time", "received_at", delay.alias("delay_hours")
    ).where(F.col("delay_hours") > hours)


def upsert_plan_state(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Merge the submissions and the ingested deliveries into the state stored under ``root``."""
    t = _t(spark, folder)
    state_dir = f"{root or run_folder(spark, 'plan_state')}/state"
    flat = P.keep_latest(P.flat_fields(P.parse_deliveries(t.payloads)))
    return state.upsert(spark, state_dir, state.submission_versions(t.submissions), state.payload_versions(flat))


def refresh_plan(spark: SparkSession, folder: str, year: str = YEAR, root: str | None = None) -> DataFrame:
    """Bring the deliveries into the plan stored in ``root`` and return the year's sub-activities."""
    return refresh.refresh_plan(_t(spark, folder), root or run_folder(spark, "refresh"), year)


def payload_field_report(spark: SparkSession, folder: str) -> DataFrame:
    """Which fields each form delivers, in what kinds of value and since when."""
    t = _t(spark, folder)
    return P.field_report(t.payloads, [*t.submissions.columns, *[group for group, _ in P.GROUPS]])


# --- streaming ------------------------------------------------------------------

def _source(folder: str) -> str:
    # a one-file glob, so the file stream reads just the deliveries table
    return f"{folder.rstrip('/')}/submission_payloads.parque[t]"


def _stream(spark: SparkSession, folder: str, root: str | None) -> str:
    """Ingest every delivery not yet taken into ``root`` as a stream."""
    root = root or run_folder(spark, "stream")
    S.run_ingest(spark, _source(folder), f"{root}/out", f"{root}/checkpoint")
    return f"{root}/out"


def stream_payload_ingest(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    out = _stream(spark, folder, root)
    return S.kept_submissions(spark, out).select(*P.INGEST_COLUMNS)


def stream_plan_state(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Start the state from the submissions, merge each micro-batch of deliveries into it."""
    t = _t(spark, folder)
    root = root or run_folder(spark, "stream_state")
    PS.run_plan_state(spark, _source(folder), t.submissions, f"{root}/out", f"{root}/checkpoint")
    return PS.current_state(spark, f"{root}/out")


def stream_daily_submission_counts(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    return S.daily_counts(S.kept_submissions(spark, _stream(spark, folder, root)))


def stream_late_delivery_monitor(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    return S.late_delivery_monitor(spark, _stream(spark, folder, root))


# --- data quality -------------------------------------------------------------------

def validate_submissions(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return quality.validate_submissions(t.submissions, t.choices, t.catalogue, t.datas, t.funding)


def conform_submissions(spark: SparkSession, folder: str) -> DataFrame:
    out = A.conform_submissions(_t(spark, folder).submissions)
    return out.select(
        "_index", "calc_financiamento", "calc_custo_total", "calc_financiamento_lacuna", "calc_custo_contratacao_evento",
        "calc_custo_instrumentos", "calc_custo_estudo", "calc_custo_deslocacao", "subactividade_tipo_outro_espec",
        "subactividade_local_inter_deta", "subactividade_local_reg_detalh", "objectivo_pess",
    )


def recompute_budget(spark: SparkSession, folder: str) -> DataFrame:
    return A.recompute_budget(_t(spark, folder).submissions).select("_index", "calc_custo_total", "calc_financiamento_lacuna")


def choice_coverage(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return quality.choice_coverage(t.submissions, t.choices)


def quarterly_target_check(spark: SparkSession, folder: str, year: str = YEAR) -> DataFrame:
    return A.quarterly_target_check(_t(spark, folder), year)


def duplicate_subactivities(spark: SparkSession, folder: str, year: str = YEAR) -> DataFrame:
    return A.duplicate_subactivities(_t(spark, folder), year)


def split_actions(spark: SparkSession, folder: str, year: str = YEAR, prefix: str = PREFIX) -> DataFrame:
    return A.split_actions(_t(spark, folder), year, prefix).select(
        "responsavel_programa", "accao_norm", "accao_sugerida", "n_variantes", "n_activities", "codigos"
    )


def validation_status_summary(spark: SparkSession, folder: str) -> DataFrame:
    return A.validation_status_summary(_t(spark, folder))


def funding_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    return A.funding_reconciliation(_t(spark, folder))


def submitter_activity(spark: SparkSession, folder: str) -> DataFrame:
    return A.submitter_activity(_t(spark, folder))


def submission_timeliness(spark: SparkSession, folder: str) -> DataFrame:
    return A.submission_timeliness(_t(spark, folder))


# --- plan building blocks ---------------------------------------------------------------

def activity_codes(spark: SparkSession, folder: str, year: str = YEAR, prefix: str = PREFIX) -> DataFrame:
    from ..operators.codes import activity_codes as codes

    t = _t(spark, folder)
    return codes(V.plan_rows(t.submissions, year), t.choices, prefix).select("_index", "codigo_actividade", "codigo_subactividade")


def activity_funders(spark: SparkSession, folder: str, year: str = YEAR) -> DataFrame:
    return funding.activity_funders_table(_t(spark, folder), year)


def place_target_list(spark: SparkSession, folder: str, year: str = YEAR) -> DataFrame:
    from ..operators.places import place_target_list as places

    t = _t(spark, folder)
    return places(V.children_of(t.geography, V.plan_rows(t.submissions, year)))


def activity_week_marks(spark: SparkSession, folder: str, year: str = YEAR) -> DataFrame:
    return A.activity_week_marks(_t(spark, folder), year)


def calendar_matrix(spark: SparkSession, folder: str, year: str = YEAR) -> DataFrame:
    return spread_cells(A.calendar_grid(_t(spark, folder), year), int(year))


def calendar_matrix_columns(spark: SparkSession, folder: str, year: str = YEAR, root: str | None = None) -> DataFrame:
    """Publish the calendar grid with one column per bucket; its rows have the cells as one list."""
    return _published(A.calendar_grid(_t(spark, folder), year), "calendar_matrix", year, root)


def geo_target_matrix(spark: SparkSession, folder: str, year: str = YEAR) -> DataFrame:
    return A.geo_target_grid(_t(spark, folder), year)


def total_duration(spark: SparkSession, folder: str, year: str = YEAR) -> DataFrame:
    return A.total_duration(_t(spark, folder), year)


def plan_locations(spark: SparkSession, folder: str, year: str = YEAR) -> DataFrame:
    return annual.plan_locations(_t(spark, folder), year)


def expense_allocation(spark: SparkSession, folder: str, year: str = YEAR) -> DataFrame:
    return annual.expense_allocation_table(_t(spark, folder), year)


# --- intervals ------------------------------------------------------------------------------

def interval_days(spark: SparkSession, folder: str) -> DataFrame:
    return A.interval_days(_t(spark, folder))


def merged_intervals(spark: SparkSession, folder: str) -> DataFrame:
    return A.merged_intervals(_t(spark, folder))


def overlapping_intervals(spark: SparkSession, folder: str) -> DataFrame:
    return A.overlapping_intervals(_t(spark, folder))


def activity_active_days(spark: SparkSession, folder: str) -> DataFrame:
    return A.activity_active_days(_t(spark, folder))


def missing_dates_activities(spark: SparkSession, folder: str, year: str = YEAR) -> DataFrame:
    return A.missing_dates_activities(_t(spark, folder), year)


# --- report tables -----------------------------------------------------------------------------

def annual_plan(spark: SparkSession, folder: str, year: str = YEAR) -> DataFrame:
    return spread_cells(annual.annual_plan(_t(spark, folder), year, PREFIX), int(year))


def _published(df: DataFrame, table: str, year: str, root: str | None) -> DataFrame:
    """Write a plan with one column per bucket; returns it with the buckets' cells as a list."""
    spark = df.sparkSession
    path = f"{root or run_folder(spark, 'plans')}/{table}"
    write_version(spread_cells(df, int(year)), path, new_run_id())
    buckets = [b[0] for b in year_buckets(int(year))]
    cells = F.when(F.col(f"`{buckets[0]}`").isNotNull(), F.array(*[F.col(f"`{b}`") for b in buckets])).alias("semanas")
    return read_latest(spark, path).select(*[cells if c == "semanas" else F.col(c) for c in df.columns])


def annual_plan_columns(spark: SparkSession, folder: str, year: str = YEAR, root: str | None = None) -> DataFrame:
    """Publish the annual plan; its rows have the calendar cells as one list."""
    return _published(annual.annual_plan(_t(spark, folder), year, PREFIX), "annual_plan", year, root).drop("_index")


def training_plan_columns(spark: SparkSession, folder: str, year: str = YEAR, root: str | None = None) -> DataFrame:
    """Publish the training plan; its rows have the calendar cells as one list."""
    return _published(annual.training_plan(_t(spark, folder), year), "training_plan", year, root).drop("_index")


def training_plan(spark: SparkSession, folder: str, year: str = YEAR) -> DataFrame:
    return spread_cells(annual.training_plan(_t(spark, folder), year), int(year))


def expense_table(spark: SparkSession, folder: str, year: str = YEAR) -> DataFrame:
    return annual.expense_table(_t(spark, folder), year, PREFIX)


def monthly_plan(spark: SparkSession, folder: str, as_of=_dt.date(2026, 1, 15), code_year: str | None = None, root: str | None = None) -> DataFrame:
    """Next month's plan, published under the run's month stamp and read back."""
    as_of = _dt.date.fromisoformat(str(as_of)[:10])
    df = monthly.monthly_plan(_t(spark, folder), as_of, code_year, PREFIX)
    root = root or run_folder(spark, "published")
    stamp = as_of.strftime("%Y-%m")
    write_snapshot({"monthly_plan": df}, root, stamp)
    from ..sources.snapshots import read_snapshot

    return read_snapshot(spark, root, "monthly_plan", stamp).drop("extracted_at")


def monthly_plan_year(spark: SparkSession, folder: str, year: int = int(YEAR)) -> DataFrame:
    return monthly.monthly_plan_year(_t(spark, folder), year, PREFIX)


def publish_snapshot(spark: SparkSession, folder: str, as_of=_dt.date(2026, 3, 5), year: str = YEAR, root: str | None = None) -> DataFrame:
    """Publish the day's annual, training and expense tables under ``YYYY-MM-DD``
    and the monthly plan under ``YYYY-MM``, all at once; return the rows written per table.

    The annual plan and the expense table start from the same coded base rows,
    which are persisted once for both writes."""
    t = _t(spark, folder)
    as_of = _dt.date.fromisoformat(str(as_of)[:10])
    root = root or run_folder(spark, "published")
    day, month = as_of.isoformat(), as_of.strftime("%Y-%m")
    base = annual.annual_base(t, year, PREFIX).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        versions = prepare_snapshot(
            {
                "annual_plan": spread_cells(annual.annual_plan(t, year, PREFIX, base), int(year)),
                "training_plan": spread_cells(annual.training_plan(t, year), int(year)),
                "expense_table": annual.expense_table(t, year, PREFIX, base),
            },
            root,
            day,
        )
    finally:
        base.unpersist()
    versions |= prepare_snapshot({"monthly_plan": monthly.monthly_plan(t, as_of, None, PREFIX)}, root, month)
    commit(spark, root, versions)
    return snapshot_rows(
        spark, root, {"annual_plan": day, "training_plan": day, "expense_table": day, "monthly_plan": month}
    )


def snapshot_history(spark: SparkSession, folder: str, prefix: str = DEFAULT_SNAPSHOT_PREFIX) -> DataFrame:
    return dashboard.snapshot_history(_t(spark, folder).published_files, prefix)


def activity_timeline(spark: SparkSession, folder: str, year: str = YEAR) -> DataFrame:
    return dashboard.activity_timeline(_t(spark, folder), year)


def daily_submissions(spark: SparkSession, folder: str, year: str = YEAR) -> DataFrame:
    return dashboard.daily_submissions(_t(spark, folder), year)


# --- funding and summaries -----------------------------------------------------------------------

def funding_ledger(spark: SparkSession, folder: str, year: str = YEAR) -> DataFrame:
    return dashboard.funding_ledger(_t(spark, folder), year)


def funding_ledger_compat(spark: SparkSession, folder: str, year: str = YEAR) -> DataFrame:
    return dashboard.funding_ledger_compat(_t(spark, folder), year)


def recomputed_cost_summary(spark: SparkSession, folder: str, year: str = YEAR) -> DataFrame:
    return A.recomputed_cost_summary(_t(spark, folder), year)


def monthly_cash_need(spark: SparkSession, folder: str, year: str = YEAR) -> DataFrame:
    return A.monthly_cash_need(_t(spark, folder), year)


def funder_summary(spark: SparkSession, folder: str, year: str = YEAR) -> DataFrame:
    return dashboard.funder_summary_table(_t(spark, folder), year)


def cost_summary_by_programme(spark: SparkSession, folder: str, year: str = YEAR) -> DataFrame:
    return dashboard.cost_summary_by(_t(spark, folder), year, "responsavel_programa")


def cost_summary_by_level(spark: SparkSession, folder: str, year: str = YEAR) -> DataFrame:
    """Cost, main funding and gap per implementation level (international,
    central, provincial, district), most costly first, with a total row."""
    return dashboard.cost_summary_by(_t(spark, folder), year, "subactividade_local")


def cost_summary_by_type(spark: SparkSession, folder: str, year: str = YEAR) -> DataFrame:
    return dashboard.cost_summary_by(_t(spark, folder), year, "subactividade_tipo")


def cost_summary_by_objective(spark: SparkSession, folder: str, year: str = YEAR) -> DataFrame:
    return dashboard.cost_summary_by(_t(spark, folder), year, "prioridade_pess")


def headline_figures(spark: SparkSession, folder: str, year: str = YEAR) -> DataFrame:
    return dashboard.headline_figures(_t(spark, folder), year)


def funding_concentration(spark: SparkSession, folder: str, year: str = YEAR) -> DataFrame:
    return funding.funding_concentration(_t(spark, folder), year)


def funder_programme_matrix(spark: SparkSession, folder: str, year: str = YEAR) -> DataFrame:
    return funding.funder_programme_matrix(_t(spark, folder), year)


def external_funder_mix(spark: SparkSession, folder: str, year: str = YEAR) -> DataFrame:
    return funding.external_funder_mix(_t(spark, folder), year)


def multi_funder_activities(spark: SparkSession, folder: str, year: str = YEAR) -> DataFrame:
    return funding.multi_funder_activities(_t(spark, folder), year)


def expense_category_totals(spark: SparkSession, folder: str, year: str = YEAR) -> DataFrame:
    return funding.expense_category_totals(_t(spark, folder), year)


def unfunded_activities(spark: SparkSession, folder: str, year: str = YEAR) -> DataFrame:
    return A.unfunded_activities(_t(spark, folder), year)


def programme_funding_gap(spark: SparkSession, folder: str) -> DataFrame:
    return A.programme_funding_gap(_t(spark, folder))


def plan_year_comparison(spark: SparkSession, folder: str, year: int = int(YEAR)) -> DataFrame:
    return A.plan_year_comparison(_t(spark, folder), str(year))


def action_rollup(spark: SparkSession, folder: str, year: str = YEAR) -> DataFrame:
    return A.action_rollup(_t(spark, folder), year, PREFIX)


def beneficiary_reach(spark: SparkSession, folder: str, year: str = YEAR) -> DataFrame:
    return A.beneficiary_reach(_t(spark, folder), year)


def place_targets_by_place(spark: SparkSession, folder: str, year: str = YEAR) -> DataFrame:
    return A.place_targets_by_place(_t(spark, folder), year)


def weekly_activity_load(spark: SparkSession, folder: str, year: str = YEAR) -> DataFrame:
    return A.weekly_activity_load(_t(spark, folder), year)


def monthly_activity_load(spark: SparkSession, folder: str, year: str = YEAR) -> DataFrame:
    return A.monthly_activity_load(_t(spark, folder), year)


# --- approximate aggregates -----------------------------------------------------------------------

def approx_distinct_submitters_by_programme(spark: SparkSession, folder: str) -> DataFrame:
    return quality.approx_distinct_submitters(_t(spark, folder).submissions)


def approx_cost_quantiles_by_type(spark: SparkSession, folder: str) -> DataFrame:
    return quality.approx_cost_quantiles(_plan(spark, folder))


def approx_median_start_by_programme(spark: SparkSession, folder: str, year: str = YEAR) -> DataFrame:
    t = _t(spark, folder)
    return quality.approx_median_start(V.plan_rows(t.submissions, year), t.datas)
