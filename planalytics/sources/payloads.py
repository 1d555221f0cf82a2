"""Raw deliveries of submissions: JSON payloads to typed rows.

Each delivery carries one submission as a JSON object. It is read with a
declared schema -- named values, ``map<string, variant>`` -- so that numbers and
text stay distinguishable and absent keys are absent. The text is read as the
only element of an array, so truncated text, arrays, bare values, a second
object or anything after the first fail to parse instead of raising. Fields are
typed before rows are moved, so neither the text nor the parsed object is shuffled.

A delivery is accepted when it parses and its ``_id`` is a JSON integer.
Copies of a delivery (same ``delivery_id``) count once. Among accepted
deliveries of one ``_id`` the latest ``received_at``, then the largest
``delivery_id``, is kept. Fields filed under a group path
(``grupo/financiamento_oe``) are read under their last path part.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.numeric import clean, to_amount

PAYLOAD_SCHEMA = T.ArrayType(T.MapType(T.StringType(), T.VariantType()))
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

TEXT_FIELDS = (
    "_submitted_by",
    "ano_subactividade",
    "responsavel_programa",
    "responsavel_pf_ma",
    "actividade_prioridade",
    "prioridade_pess",
    "objectivo_especifico",
    "accao_estrategica_descricao",
    "accao_estrategica_indicador",
    "accao_estrategica_meta",
    "subactividade_titulo",
    "subactividade_descricao",
    "subactividade_tipo",
    "subactividade_modalidade",
    "formacao_modalidade",
    "subactividade_local",
    "subactividade_indicador",
    "subactividade_beneficiario",
    "observacao",
)
AMOUNT_FIELDS = (
    "subactividade_meta",
    "financiamento_oe",
    "financiamento_fundo_global",
    "financiamento_banco_mundial",
    "financiamento_prosaude",
    "financiamento_outro_total",
    "calc_financiamento",
    "calc_custo_total",
    "calc_financiamento_lacuna",
)
GROUPS = (("datas_impl", "n_datas"), ("geografia_impl", "n_geo"), ("financiamento_outro", "n_fin"))

INGEST_COLUMNS = (
    "_id", "delivery_id", "received_at", "form_uid", "uuid", "root_uuid", "deprecated_uuid", "submission_time",
    "ano_subactividade", "responsavel_programa", "subactividade_tipo", "financiamento_oe", "financiamento_prosaude",
    "financiamento_outro_total", "calc_custo_total", "n_datas", "n_geo", "n_fin",
)

_INTEGER_TYPES = r"^(BIGINT|INT|SMALLINT|TINYINT)$"
_NUMBER_TYPES = r"^(BIGINT|INT|SMALLINT|TINYINT|DOUBLE|FLOAT|DECIMAL.*)$"


def _grouped(m: Column) -> Column:
    """The entries filed under a group path (a '/' outside the meta/ prefix)."""
    return F.map_filter(m, lambda k, v: ~k.startswith("meta/") & k.contains("/"))


def _value(m: Column, name: str, grouped: Column | None = None) -> Column:
    """The variant stored under ``name``, or under a group path ending in ``/name``.

    ``grouped`` is the precomputed group-path entries of the row (usually
    empty), so each field looks up one small map instead of scanning them all.
    """
    direct = F.try_element_at(m, F.lit(name))
    if name.startswith("meta/"):
        return direct
    grouped = _grouped(m) if grouped is None else grouped
    hits = F.map_values(F.map_filter(grouped, lambda k, v: F.substring_index(k, "/", -1) == name))
    return F.coalesce(direct, F.try_element_at(hits, F.lit(1)))


def _text(v: Column) -> Column:
    return F.try_variant_get(v, "$", "string")


def _amount(v: Column) -> Column:
    kind = F.schema_of_variant(v)
    return (
        F.when(kind.rlike(_NUMBER_TYPES), F.try_variant_get(v, "$", "double"))
        .when(kind == "STRING", to_amount(_text(v)))
    )


def _strip_uuid(c: Column) -> Column:
    return F.regexp_replace(c, "^uuid:", "")


def read_objects(payloads: DataFrame) -> DataFrame:
    """Deliveries with ``__m``, their text's one JSON object as named values, in place of the text; null for anything else.

    A generator of one row parses the text: filters on parsed fields can't move below it
    and take a copy of the parse along, so each text is parsed once.
    """
    whole = F.from_json(F.concat(F.lit("["), F.col("payload"), F.lit("]")), PAYLOAD_SCHEMA, STRICT_JSON)
    rows = payloads.select("delivery_id", "received_at", "form_uid", F.explode(F.array(whole)).alias("__whole"))
    only = F.when(F.size("__whole") == 1, F.try_element_at("__whole", F.lit(1)))
    return rows.select("delivery_id", "received_at", "form_uid", only.alias("__m"))


def parse_deliveries(payloads: DataFrame) -> DataFrame:
    """Every delivery row with its parse outcome and typed fields.

    Columns: delivery fields without the payload, ``_id`` (null unless an
    integer), ``reason`` (null when accepted, else 'unparseable' or 'missing_id'),
    the flat fields, and each repeat group as an array. Copies of a delivery stay:
    they cannot change which delivery of an ``_id`` is the latest.
    """
    parsed = read_objects(payloads).withColumn("__g", _grouped(F.col("__m")))
    m, g = F.col("__m"), F.col("__g")
    idv = F.try_element_at(m, F.lit("_id"))
    is_int = F.coalesce(F.schema_of_variant(idv).rlike(_INTEGER_TYPES), F.lit(False))
    cols = {
        "_id": F.when(is_int, F.try_variant_get(idv, "$", "bigint")),
        "reason": F.when(m.isNull(), F.lit("unparseable")).when(~is_int, F.lit("missing_id")),
        "uuid": _text(_value(m, "_uuid", g)),
        "root_uuid": _strip_uuid(_text(_value(m, "meta/rootUuid"))),
        "deprecated_uuid": _strip_uuid(_text(_value(m, "meta/deprecatedID"))),
        "submission_time": _text(_value(m, "_submission_time", g)).try_cast("timestamp_ntz"),
    }
    cols |= {name: _text(_value(m, name, g)) for name in TEXT_FIELDS}
    cols |= {name: _amount(_value(m, name, g)) for name in AMOUNT_FIELDS}
    cols |= {f"__{group}": F.try_variant_get(_value(m, group, g), "$", "array<variant>") for group, _ in GROUPS}
    return parsed.select("delivery_id", "received_at", "form_uid", *[c.alias(name) for name, c in cols.items()])


def quarantine(parsed: DataFrame) -> DataFrame:
    """Rejected deliveries with their reason, one row per delivery."""
    rejected = parsed.where(F.col("reason").isNotNull()).select("delivery_id", "received_at", "form_uid", "reason")
    return rejected.dropDuplicates(["delivery_id"])


def keep_latest(parsed: DataFrame) -> DataFrame:
    """The kept delivery of each accepted ``_id``."""
    accepted = parsed.where(F.col("reason").isNull())
    cols = [c for c in accepted.columns if c not in ("_id", "reason")]
    best = accepted.groupBy("_id").agg(
        F.max_by(F.struct(*cols), F.struct("received_at", "delivery_id")).alias("__k")
    )
    return best.select("_id", "__k.*")


def flat_fields(parsed: DataFrame) -> DataFrame:
    """Parsed deliveries with counts of the repeat groups in place of the groups."""
    counts = {count: F.coalesce(F.size(f"__{group}"), F.lit(0)).cast("bigint") for group, count in GROUPS}
    return parsed.withColumns(counts).drop(*[f"__{group}" for group, _ in GROUPS])


def group_fields(parsed: DataFrame) -> DataFrame:
    """Parsed deliveries with their repeat groups only."""
    return parsed.select("delivery_id", "received_at", "_id", "reason", *[f"__{group}" for group, _ in GROUPS])


def _element_text(element: Column, name: str) -> Column:
    return F.try_variant_get(element, f"$.{name}", "string")


def _element_day(element: Column, name: str) -> Column:
    text = _element_text(element, name)
    return F.when(text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(text, "yyyy-MM-dd"))


def _element_amount(element: Column, name: str) -> Column:
    return _amount(F.try_variant_get(element, f"$.{name}", "variant"))


def with_group_figures(parsed: DataFrame) -> DataFrame:
    """Parsed deliveries with figures of their repeat groups in place of the groups:
    earliest start and latest end of valid intervals, number of places, external funding."""
    start, end = (lambda e, name=name: _element_day(e, name) for name in ("subactividade_data_inicio", "subactividade_data_fim"))
    valid = F.filter(F.transform("__datas_impl", lambda e: F.struct(start(e).alias("a"), end(e).alias("b"))), lambda x: x["a"] <= x["b"])
    amounts = F.transform("__financiamento_outro", lambda e: F.coalesce(clean(_element_amount(e, "financiamento_outro")), F.lit(0.0)))
    figures = {
        "inicio": F.array_min(F.transform(valid, lambda x: x["a"])),
        "fim": F.array_max(F.transform(valid, lambda x: x["b"])),
        "n_lugares": F.coalesce(F.size("__geografia_impl"), F.lit(0)).cast("bigint"),
        "financiamento_externo": F.coalesce(F.aggregate(amounts, F.lit(0.0), lambda total, x: total + x), F.lit(0.0)),
    }
    return parsed.withColumns(figures).drop(*[f"__{group}" for group, _ in GROUPS])


def field_report(payloads: DataFrame, known: list[str]) -> DataFrame:
    """Per form and top-level key: how many deliveries have it, with what kinds of value, and since when.

    ``known`` are the field names the plan's tables have. Copies of a delivery count once.
    Each delivery also gives one row without a key, which counts the form's deliveries.
    """
    read = read_objects(payloads).withColumnRenamed("__m", "m").where(F.col("m").isNotNull())
    kinds = F.transform(
        F.map_entries("m"), lambda x: F.struct(x["key"].alias("campo"), F.coalesce(F.schema_of_variant(x["value"]), F.lit("VOID")).alias("kind"))
    )
    kinds = F.transform(kinds, lambda x: F.struct(x["campo"].alias("campo"), F.substring_index(x["kind"], "<", 1).alias("kind")))
    once = read.select("delivery_id", "form_uid", "received_at", kinds.alias("kinds")).dropDuplicates(["delivery_id"])
    rows = once.select("form_uid", "received_at", F.explode_outer(F.concat("kinds", F.array(F.struct(F.lit(None).cast("string").alias("campo"), F.lit("").alias("kind"))))).alias("k"))
    kind = F.col("k.kind")
    counts = rows.groupBy("form_uid", F.col("k.campo").alias("campo")).agg(
        F.count(F.lit(1)).alias("n_entregas"),
        F.count_if(kind == "STRING").alias("n_texto"),
        F.count_if(kind.rlike(_NUMBER_TYPES)).alias("n_numero"),
        F.count_if(kind == "ARRAY").alias("n_lista"),
        F.count_if(kind == "VOID").alias("n_nulo"),
        F.min("received_at").alias("primeira"),
        F.max("received_at").alias("ultima"),
    )
    total = F.max(F.when(F.col("campo").isNull(), F.col("n_entregas"))).over(Window.partitionBy("form_uid"))
    name = F.substring_index("campo", "/", -1)
    return counts.withColumn("n_sem", total - F.col("n_entregas")).where(F.col("campo").isNotNull()).select(
        "form_uid", "campo", "n_entregas", "n_sem", "n_texto", "n_numero", "n_lista", "n_nulo", "primeira", "ultima",
        (F.col("campo").startswith("meta/") | name.isin(known)).alias("conhecido"),
    )


def _elements(group: str) -> Column:
    """The group's elements with its name and their places; empty without the group."""
    placed = F.transform(f"__{group}", lambda e, i: F.struct(F.lit(group).alias("grp"), i.alias("position"), e.alias("__e")))
    return F.coalesce(placed, F.array())


def child_rows(kept: DataFrame) -> DataFrame:
    """One row per element of the repeat-group arrays of kept deliveries.

    ``grp`` names the array, ``position`` is the element's 0-based place.
    Fields of other groups, absent fields and non-object elements are null.
    """
    rows = kept.select("_id", F.inline(F.concat(*[_elements(group) for group, _ in GROUPS])))
    e = F.col("__e")
    field, day, amount = (lambda name, read=read: read(e, name) for read in (_element_text, _element_day, _element_amount))

    is_dates = F.col("grp") == "datas_impl"
    is_geo = F.col("grp") == "geografia_impl"
    is_fin = F.col("grp") == "financiamento_outro"
    return rows.select(
        "_id",
        "grp",
        F.col("position").cast("int").alias("position"),
        F.when(is_dates, day("subactividade_data_inicio")).alias("data_inicio"),
        F.when(is_dates, day("subactividade_data_fim")).alias("data_fim"),
        F.when(is_geo, field("geo_nome_geo_label")).alias("place"),
        F.when(is_geo, amount("meta_geo")).alias("target"),
        F.when(is_fin, field("financiamento_outro_especificacao")).alias("especificacao"),
        F.when(is_fin, field("financiamento_outro_especificacao_")).alias("especificacao_livre"),
        F.when(is_fin, amount("financiamento_outro")).alias("amount"),
    )


def ingest(payloads: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(accepted flat submissions, child rows, quarantine) of a set of deliveries."""
    return split_parsed(parse_deliveries(payloads))


def split_parsed(parsed: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(accepted flat submissions, child rows, quarantine) of parsed deliveries."""
    return keep_latest(flat_fields(parsed)), child_rows(keep_latest(group_fields(parsed))), quarantine(parsed)


def write_ingest(payloads: DataFrame, out: str) -> str:
    """Write the flat submissions (keyed by ``_id``), the child rows (keyed by
    ``_id``, group and position) and the quarantine under ``out`` as new
    versions of ``submissions``, ``children`` and ``quarantine``; returns the
    run id. Readers take each table's latest committed version, so a rerun
    over the same deliveries replaces the tables with identical ones. The
    parsed deliveries are kept while the three tables are written from them."""
    from ..session import new_run_id
    from ..sources.store import write_version

    run = new_run_id()
    parsed = parse_deliveries(payloads).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        for name, table in zip(("submissions", "children", "quarantine"), split_parsed(parsed)):
            write_version(table, f"{out}/{name}", run)
    finally:
        parsed.unpersist()
    return run
