"""Domain constants of the work-plan forms.

Everything that must match the form definition or the published reports
(coded fields, funder names, month names, expense routing) lives here so
that jobs take it as data instead of hard-coding it in several places.
"""

from __future__ import annotations

# Columns whose values are choice codes, labelled through the ``choices`` table.
CODED_FIELDS = (
    "responsavel_programa",
    "responsavel_pf_ma",
    "actividade_prioridade",
    "prioridade_pess",
    "objectivo_especifico",
    "subactividade_tipo",
    "subactividade_modalidade",
    "formacao_modalidade",
    "subactividade_local",
)

# The five funding columns of a sub-activity, in report order.
FUNDING_COLUMNS = (
    "financiamento_oe",
    "financiamento_fundo_global",
    "financiamento_banco_mundial",
    "financiamento_prosaude",
    "financiamento_outro_total",
)

# Parent-level funders named in the annual plan's funder list, in list order,
# after the external funders of the repeat group.
PARENT_FUNDER_NAMES = (
    ("financiamento_oe", "OE"),
    ("financiamento_fundo_global", "Fundo Global"),
    ("financiamento_banco_mundial", "Banco Mundial"),
    ("financiamento_prosaude", "ProSaude"),
)

# Annual plan: external funder multi-select codes and the names printed for them.
ANNUAL_FUNDER_NAMES = {
    "fonte_cdc": "CDC/COAG",
    "fonte_fdc": "FDC",
    "fonte_fnuap": "FNUAP",
    "fonte_gavi": "GAVI",
    "fonte_oim": "OIM",
    "fonte_oms": "OMS",
    "fonte_pepfar": "PEPFAR",
    "fonte_prosaude": "ProSaude",
    "fonte_rti": "RTI",
    "fonte_unicef": "UNICEF",
}
# The multi-select code whose free-text companion names the funder.
OTHER_FUNDER_CODE = "fonte_outros"

# Dashboard funding ledger: funder code with the 'fonte_' prefix removed, and
# its display name. Any other value (several codes, unknown, null) is 'Outro'.
LEDGER_FUNDER_NAMES = {
    "banco_mundial": "Banco Mundial",
    "cdc": "CDC/COAG",
    "fdc": "FDC",
    "fnuap": "FNUAP",
    "fundo_global": "Fundo Global",
    "gavi": "GAVI",
    "oim": "OIM",
    "oms": "OMS",
    "pepfar_1": "PEPFAR",
    "prosaude": "ProSaude",
    "rti": "RTI",
    "unicef": "UNICEF",
    "outros": "Outra",
}
LEDGER_OTHER_NAME = "Outro"

# Portuguese month names, January to December.
PORTUGUESE_MONTHS = (
    "Janeiro", "Fevereiro", "Março", "Abril", "Maio", "Junho",
    "Julho", "Agosto", "Setembro", "Outubro", "Novembro", "Dezembro",
)

# English month abbreviations used in month-week bucket names (Jan_01 ...).
ENGLISH_MONTH_ABBREVIATIONS = (
    "Jan", "Feb", "Mar", "Apr", "May", "Jun",
    "Jul", "Aug", "Sep", "Oct", "Nov", "Dec",
)

# Monthly plan classification of an interval against the month it is planned in.
NEW_THIS_MONTH = "Nova (início neste mês no plano)"
CONTINUING = "Continua (iniciou em meses anteriores e continua neste mês)"

# Activity types that make up the training plan.
TRAINING_TYPES = ("formacao_capacitacao",)

# Location levels whose plan location shows the target next to the label.
TARGET_IN_LOCATION_LABELS = ("Nivel Internacional", "Nivel Central")
INTERNATIONAL_LEVEL = "nivel_internacional"

# Expense table routing: column stem, level the cell applies to
# ('domestic', 'international', 'any' or None for always empty), and the
# cost column whose amount fills it.
EXPENSE_RULES = (
    ("ttd_ajudas_domesticas", "domestic", "calc_custo_viagem_ajudas"),
    ("ttd_ajudas_internacionais", "international", "calc_custo_viagem_ajudas"),
    ("ttd_outras_despesas_pessoal", None, None),
    ("ttd_bens_combustivel", "any", "calc_custo_viagem_terrestre"),
    ("ttd_bens_gerais", None, None),
    ("ttd_servicos_coms", "domestic", "calc_custo_contratacao_recarga"),
    ("ttd_servicos_passagens_domesticas", "domestic", "calc_sum_viagem_passagens"),
    ("ttd_servicos_passagens_internacionais", "international", "calc_sum_viagem_passagens"),
    ("ttd_servicos_gerais", None, None),
)
# Funder classes of the expense table: suffix and the single funder name that selects it.
EXPENSE_CLASSES = (("oe", "OE"), ("prosaude", "ProSaude"), ("outro", None))

# Columns the form may omit, with their types; added as typed nulls when absent.
OPTIONAL_COLUMNS = (
    ("calc_custo_contratacao_evento", "double"),
    ("calc_custo_instrumentos", "double"),
    ("calc_custo_estudo", "double"),
    ("calc_custo_deslocacao", "double"),
    ("subactividade_tipo_outro_espec", "string"),
    ("subactividade_local_inter_deta", "string"),
    ("subactividade_local_reg_detalh", "string"),
    ("objectivo_pess", "string"),
)

# Cost parts summed into the recomputed total: every column starting with this
# prefix, plus the extra columns listed.
COST_PART_PREFIX = "custo_"
COST_PART_EXTRA = ("calc_custo_contratacao",)

# Defaults of the jobs.
DEFAULT_YEAR = "2026"
DEFAULT_CODE_PREFIX = "PLAN"
DEFAULT_FORM_NAME = "Planificação Anual de Actividades"
DEFAULT_SNAPSHOT_PREFIX = "plano_anual_"
SNAPSHOT_FOLDER = "Dataout/"
LATE_DELIVERY_HOURS = 168
