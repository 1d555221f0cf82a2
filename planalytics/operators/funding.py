"""Funders of a sub-activity, the funding ledger and the expense allocation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..config import EXPENSE_CLASSES, EXPENSE_RULES, INTERNATIONAL_LEVEL, PARENT_FUNDER_NAMES
from ..functions.funders import decode_multiselect, ledger_funder_name
from ..functions.numeric import clean


def activity_funders(plan: DataFrame, funding: DataFrame, sep: str = ", ") -> DataFrame:
    """Per plan row: ``financiador`` (funder names in order, each once) and
    ``n_financiador``; both null when it has no funder.

    Order: external funders of its repeat-group rows by ``_index`` (codes in
    written order, then the free text for 'other'), then OE, Fundo Global,
    Banco Mundial and ProSaude when their amount is non-null and not 0.
    Names are reduced to their first occurrence per parent before collecting,
    so a parent's list holds at most one entry per distinct name.
    """
    keys = plan.select(F.col("_index").alias("__pk"))
    kids = funding.join(keys, funding["_parent_index"] == keys["__pk"], "left_semi")
    external = kids.select(
        "_parent_index",
        "_index",
        F.posexplode(decode_multiselect("financiamento_outro_especificacao", "financiamento_outro_especificacao_")).alias(
            "__pos", "__name"
        ),
    ).select(
        "_parent_index",
        "__name",
        F.lit(0).alias("__grp"),
        F.col("_index").alias("__o1"),
        F.col("__pos").alias("__o2"),
    )
    own = plan.select(
        F.col("_index").alias("_parent_index"),
        F.explode(
            F.filter(
                F.array(
                    *[
                        F.when(F.coalesce(clean(c) != 0, F.lit(False)), F.struct(F.lit(i).alias("i"), F.lit(name).alias("n")))
                        for i, (c, name) in enumerate(PARENT_FUNDER_NAMES)
                    ]
                ),
                lambda x: x.isNotNull(),
            )
        ).alias("__f"),
    ).select("_parent_index", F.col("__f.n").alias("__name"), F.lit(1).alias("__grp"), F.col("__f.i").cast("bigint").alias("__o1"), F.lit(0).alias("__o2"))
    names = external.unionByName(own)
    first = names.groupBy("_parent_index", "__name").agg(F.min(F.struct("__grp", "__o1", "__o2")).alias("__o"))
    lists = first.groupBy("_parent_index").agg(F.array_sort(F.collect_list(F.struct("__o", "__name"))).alias("__l"))
    lists = lists.select(F.col("_parent_index").alias("_index"), F.transform("__l", lambda x: x["__name"]).alias("__names"))
    out = plan.select("_index").join(lists, "_index", "left")
    return out.select(
        "_index",
        F.when(F.size("__names") > 0, F.array_join("__names", sep)).alias("financiador"),
        F.when(F.size("__names") > 0, F.size("__names")).cast("bigint").alias("n_financiador"),
    )


def expense_allocation(rows: DataFrame, level: str = "subactividade_local") -> DataFrame:
    """Add the 27 ``ttd_{stem}_{class}`` cost cells.

    ``rows`` carries ``financiador``, ``n_financiador``, the raw level code and
    the cost columns. A cell is filled only for single-funder rows, in the
    class of that funder (OE, ProSaude, else other), when the level matches
    the category; it copies the amount, null included. Nothing is split pro rata.
    """
    single = F.coalesce(F.col("n_financiador") == 1, F.lit(False))
    lvl = F.col(level)
    level_test = {
        "domestic": F.coalesce(lvl.isNotNull() & (lvl != INTERNATIONAL_LEVEL), F.lit(False)),
        "international": F.coalesce(lvl == INTERNATIONAL_LEVEL, F.lit(False)),
        "any": F.lit(True),
    }
    named = {name for _, name in EXPENSE_CLASSES if name}
    cells = {}
    for stem, where, amount in EXPENSE_RULES:
        for suffix, funder in EXPENSE_CLASSES:
            name = f"{stem}_{suffix}"
            if where is None:
                cells[name] = F.lit(None).cast("double")
                continue
            if funder is not None:
                cls = F.col("financiador") == F.lit(funder)
            else:
                cls = ~F.col("financiador").isin(*named)
            cond = single & F.coalesce(cls, F.lit(False)) & level_test[where]
            src = F.col(amount).cast("double") if amount in rows.columns else F.lit(None).cast("double")
            cells[name] = F.when(cond, src).cast("double")
    return rows.withColumns(cells)


def expense_columns() -> list[str]:
    return [f"{stem}_{suffix}" for stem, _, _ in EXPENSE_RULES for suffix, _ in EXPENSE_CLASSES]


def external_contributions(funding: DataFrame) -> DataFrame:
    """Positive amounts of the repeat-group rows, keyed by their parent's ``_index``."""
    return funding.select(
        F.col("_parent_index").alias("_index"),
        F.col("_index").alias("source_index"),
        F.lit("Outro").alias("financiador"),
        ledger_funder_name("financiamento_outro_especificacao").alias("financiador_detalhe"),
        clean("financiamento_outro").alias("valor"),
    ).where(F.col("valor") > 0)


def funding_ledger(plan: DataFrame, funding: DataFrame) -> DataFrame:
    """One row per positive contribution to a plan row.

    The plan row's own OE and ProSaude amounts count once (``source_index``
    null); each repeat-group row adds its amount as funder class 'Outro', named
    from its code. ``plan`` carries the dimension columns to keep.
    """
    dims = [c for c in plan.columns if c not in ("financiamento_oe", "financiamento_prosaude")]
    own = plan.select(
        *dims,
        F.explode(
            F.array(
                F.struct(F.lit("OE").alias("financiador"), F.lit("OE").alias("financiador_detalhe"), clean("financiamento_oe").alias("valor")),
                F.struct(
                    F.lit("ProSaude").alias("financiador"), F.lit("ProSaude").alias("financiador_detalhe"), clean("financiamento_prosaude").alias("valor")
                ),
            )
        ).alias("__c"),
    ).select(*dims, F.lit(None).cast("bigint").alias("source_index"), "__c.*")
    external = external_contributions(funding).join(plan.select(*dims), "_index")
    return own.where(F.col("valor") > 0).unionByName(external.select(own.columns))


def activity_funders_compat(plan: DataFrame, funding: DataFrame, sep: str = ", ") -> DataFrame:
    """The funder list as the original workbook builds it.

    Each repeat-group row becomes one text (its known funder names, then the
    free text as given -- 'NA' when missing -- if 'other' is selected); a
    parent keeps its distinct row texts in row order, then the OE, Fundo
    Global, Banco Mundial and ProSaude flags. The count is commas plus one, so
    a comma inside free text or an empty row text inflates it.
    """
    from ..config import ANNUAL_FUNDER_NAMES, OTHER_FUNDER_CODE
    from ..functions.funders import literal_map, split_codes
    from ..functions.text import count_list_items

    keys = plan.select(F.col("_index").alias("__pk"))
    kids = funding.join(keys, funding["_parent_index"] == keys["__pk"], "left_semi")
    codes = split_codes("financiamento_outro_especificacao")
    names = F.filter(F.transform(codes, lambda x: F.try_element_at(literal_map(ANNUAL_FUNDER_NAMES), x)), lambda x: x.isNotNull())
    names = F.when(
        F.array_contains(codes, OTHER_FUNDER_CODE),
        F.concat(names, F.array(F.coalesce(F.col("financiamento_outro_especificacao_"), F.lit("NA")))),
    ).otherwise(names)
    texts = kids.select("_parent_index", "_index", F.array_join(F.coalesce(names, F.array().cast("array<string>")), sep).alias("__t"))
    first = texts.groupBy("_parent_index", "__t").agg(F.min("_index").alias("__o"))
    per_parent = first.groupBy("_parent_index").agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("__o", "__t"))), lambda x: x["__t"]), sep).alias("__ext")
    )
    joined = plan.join(per_parent.withColumnRenamed("_parent_index", "_index"), "_index", "left")
    flags = [F.when(clean(c) != 0, F.lit(n)) for c, n in PARENT_FUNDER_NAMES]
    parts = F.filter(F.array(F.col("__ext"), *flags), lambda x: x.isNotNull() & (x != ""))
    text = F.when(F.size(parts) > 0, F.array_join(parts, sep))
    return joined.select("_index", text.alias("financiador"), count_list_items(text).cast("bigint").alias("n_financiador"))


def funding_ledger_compat(plan: DataFrame, funding: DataFrame) -> DataFrame:
    """The ledger as the original dashboard builds it: the repeat-group table
    is flattened with its parent first, so a parent's OE and ProSaude amounts
    repeat once per child row and vanish when it has none."""
    dims = [c for c in plan.columns if c not in ("financiamento_oe", "financiamento_prosaude")]
    flat = funding.select(
        F.col("_parent_index").alias("_index"),
        F.col("_index").alias("source_index"),
        "financiamento_outro_especificacao",
        clean("financiamento_outro").alias("__outro"),
    ).join(plan, "_index")
    rows = flat.select(
        *dims,
        "source_index",
        F.explode(
            F.array(
                F.struct(F.lit("OE").alias("financiador"), F.lit("OE").alias("financiador_detalhe"), clean("financiamento_oe").alias("valor")),
                F.struct(F.lit("ProSaude").alias("financiador"), F.lit("ProSaude").alias("financiador_detalhe"), clean("financiamento_prosaude").alias("valor")),
                F.struct(
                    F.lit("Outro").alias("financiador"),
                    ledger_funder_name("financiamento_outro_especificacao").alias("financiador_detalhe"),
                    F.col("__outro").alias("valor"),
                ),
            )
        ).alias("__c"),
    ).select(*dims, "source_index", "__c.*")
    return rows.where(F.col("valor") > 0)
