"""Repair known formatting issues in rejected rows and append recovered rows to their models.

Only the values that caused a rejection are modified. Blank values become null and the rest are
trimmed. For numbers, a leading dollar sign is stripped and commas become decimal points. Dates and
timestamps starting with DD/MM/YYYY are converted to YYYY-MM-DD. A row is recovered if all its
values parse after repair.
"""

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from tallyhouse.functions.lineage import SOURCE_FILE
from tallyhouse.functions.parsing import DATE, TIMESTAMP
from tallyhouse.functions.text import blank_sql, literal, quoted, trim_sql
from tallyhouse.jobs.stage import REJECTS
from tallyhouse.operators.staging import RAW_ROW, REJECT_REASON, Field, Model
from tallyhouse.sources.warehouse import Warehouse

REPAIRS = "repairs"

_CELLS = "_cells"
_RECOVERED = f"NOT array_contains({_CELLS}.outcome, 'unrepaired')"


def replay_rejects(warehouse: Warehouse, model: Model) -> int:
    """Move repairable rejected rows into the model and return the recovered row count.

    The model, remaining rejects and repair log are published atomically, so an interrupted or
    repeated replay never loses or duplicates rows. Neither raw nor staged rows are read.
    """
    if not model.typed_fields:
        return 0
    observation = Observation()
    with warehouse.staged(model.name).publishing(append=True) as snapshot:
        rejects_df = warehouse.staged(model.name).current().read(REJECTS)
        attempts_df = _attempt_repairs(model, rejects_df)
        recovered_df = attempts_df.filter(_RECOVERED)
        repaired_df = recovered_df.withColumns(
            {
                field.source: F.expr(_usable_text_sql(field))
                for field in model.typed_fields
            }
        )
        snapshot.write(
            model.name,
            model.accepted(repaired_df).observe(
                observation, F.count("*").alias("rows")
            ),
        )
        snapshot.write(REPAIRS, _explode_repair_attempts(model, recovered_df))
        snapshot.replace(
            REJECTS,
            attempts_df.filter(f"NOT {_RECOVERED}").select(RAW_ROW, REJECT_REASON),
        )
        snapshot.properties["rejected_rows"] -= observation.get["rows"]
    return observation.get["rows"]


def get_repair_outcomes(warehouse: Warehouse, model: Model) -> DataFrame:
    """Return each invalid value's outcome after a replay, whether or not its row was recovered.

    The columns are `model`, `column_name`, `record_id`, `_source_file`, `raw_value`, `outcome`
    (`nulled`, `repaired` or `unrepaired`), `repaired_value` and `row_recovered`.
    """
    snapshot = warehouse.staged(model.name).current()
    unrecovered_df = _explode_repair_attempts(
        model, _attempt_repairs(model, snapshot.read(REJECTS))
    )
    return snapshot.read(REPAIRS).unionByName(unrecovered_df)


def _repair_text_sql(field: Field) -> str:
    trimmed_sql = trim_sql(quoted(field.source))
    if field.target in (DATE, TIMESTAMP):
        return (
            rf"regexp_replace({trimmed_sql}, r'\A(\d\d)/(\d\d)/(\d{{4}})', '$3-$2-$1')"
        )
    return rf"replace(regexp_replace({trimmed_sql}, r'\A\$ *', ''), ',', '.')"


def _usable_text_sql(field: Field) -> str:
    repaired_sql = f"nullif({_repair_text_sql(field)}, '')"
    return f"IF({field.value_sql} IS NULL, {repaired_sql}, {quoted(field.source)})"


def _attempt_repairs(model: Model, rejects_df: DataFrame) -> DataFrame:
    """Add each rejected row's raw columns and an array with one repair result per invalid value."""

    def build_attempt_sql(field: Field) -> str:
        raw_sql = quoted(field.source)
        repaired_sql = _repair_text_sql(field)
        outcome_sql = f"""CASE WHEN {blank_sql(raw_sql)} THEN 'nulled'
            WHEN {field.target.sql(repaired_sql)} IS NULL THEN 'unrepaired' ELSE 'repaired' END"""
        return f"""IF({raw_sql} IS NOT NULL AND {field.value_sql} IS NULL, struct(
            {literal(field.source)} AS column_name, {raw_sql} AS raw_value,
            {outcome_sql} AS outcome, {repaired_sql} AS rewritten), NULL)"""

    attempts_sql = f"array_compact(array({', '.join(map(build_attempt_sql, model.typed_fields))})) AS {_CELLS}"
    return rejects_df.selectExpr("*", f"{RAW_ROW}.*").selectExpr("*", attempts_sql)


def _explode_repair_attempts(model: Model, attempts_df: DataFrame) -> DataFrame:
    return attempts_df.selectExpr("*", f"explode({_CELLS}) AS _cell").selectExpr(
        f"{literal(model.name)} AS model",
        "_cell.column_name",
        f"{quoted(model.fields[0].source)} AS record_id",
        SOURCE_FILE,
        "_cell.raw_value",
        "_cell.outcome",
        "IF(_cell.outcome = 'repaired', _cell.rewritten, NULL) AS repaired_value",
        f"{_RECOVERED} AS row_recovered",
    )
