"""Staging models: typed projections of raw string tables.

Casts are strict: nulls are preserved, but an unparseable value, including a blank string, rejects
its row instead of becoming null. Nothing is trimmed, deduplicated or shuffled.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from tallyhouse.functions.lineage import LINEAGE, SOURCE_FILE
from tallyhouse.functions.parsing import TargetType
from tallyhouse.functions.text import literal, quoted

RAW_ROW = "_raw_row"
REJECT_REASON = "_reject_reason"


class MissingColumnsError(ValueError):
    """Raised when a raw table is missing columns required by a model."""

    def __init__(self, model: str, columns: list[str]) -> None:
        super().__init__(f"The source of {model} lacks {', '.join(columns)}")
        self.columns = columns


@dataclass(frozen=True)
class Field:
    """A model column mapped from a raw column. It remains a string if no target type is set."""

    name: str
    source: str
    target: TargetType | None = None
    description: str = ""

    @property
    def value_sql(self) -> str:
        """SQL for the staged value, which is null if parsing fails."""
        return (
            self.target.sql(quoted(self.source)) if self.target else quoted(self.source)
        )

    @property
    def is_bad_sql(self) -> str:
        """SQL predicate on the output of `Model.cast`, true if this field failed to parse."""
        return f"({quoted(self.name)} IS NULL AND {RAW_ROW}.{quoted(self.source)} IS NOT NULL)"


@dataclass(frozen=True)
class Model:
    """A staging model: fields from one raw table, then lineage. `grain` identifies a row."""

    name: str
    source: str
    fields: tuple[Field, ...]
    grain: tuple[str, ...] = ()
    description: str = ""

    @property
    def columns(self) -> list[str]:
        """The names of the staged columns."""
        return [*(field.name for field in self.fields), *LINEAGE]

    @property
    def typed_fields(self) -> list[Field]:
        """The fields with a target type, which can cause a row to be rejected."""
        return [field for field in self.fields if field.target]

    def cast(self, raw_df: DataFrame) -> DataFrame:
        """Return all rows with staged columns, `_raw_row` and `_reject_reason` (null if valid)."""
        error_exprs = [
            f"IF({field.is_bad_sql}, {literal(f'{field.source} is not {field.target.name}')}, NULL)"
            for field in self.typed_fields
        ]
        reason_sql = f"IF({self._any_bad_sql}, concat_ws('; ', array({', '.join(error_exprs)})), NULL)"
        parsed_df = self._checked(raw_df).selectExpr(
            *self._projection, f"struct(*) AS {RAW_ROW}"
        )
        return parsed_df.selectExpr("*", f"{reason_sql} AS {REJECT_REASON}")

    def accepted(self, raw_df: DataFrame) -> DataFrame:
        """Return the staged table, keeping only rows with no parse failures."""
        valid_predicates = [
            f"({quoted(field.source)} IS NULL OR {field.value_sql} IS NOT NULL)"
            for field in self.typed_fields
        ]
        valid_df = self._checked(raw_df).filter(
            " AND ".join(valid_predicates) or "true"
        )
        return valid_df.selectExpr(*self._projection)

    def bad_cells(self, raw_df: DataFrame) -> DataFrame:
        """Return one row per cell that fails to parse.

        The output has `model`, `column_name`, `target_type`, `raw_value`, `record_id` (the raw
        value of the model's first field) and `_source_file`.
        """
        cell_exprs = [
            f"struct({literal(field.source)} AS column_name, "
            f"{literal(field.target.name)} AS target_type, "
            f"IF({field.value_sql} IS NULL, {quoted(field.source)}, NULL) AS raw_value)"
            for field in self.typed_fields
        ]
        return (
            self._checked(raw_df)
            .selectExpr(
                f"{literal(self.name)} AS model",
                f"inline(array({', '.join(cell_exprs)}))",
                f"{quoted(self.fields[0].source)} AS record_id",
                SOURCE_FILE,
            )
            .filter("raw_value IS NOT NULL")
        )

    @property
    def _projection(self) -> list[str]:
        return [
            *(f"{field.value_sql} AS {quoted(field.name)}" for field in self.fields),
            *LINEAGE,
        ]

    @property
    def _any_bad_sql(self) -> str:
        return " OR ".join(field.is_bad_sql for field in self.typed_fields) or "false"

    def _checked(self, raw_df: DataFrame) -> DataFrame:
        required_columns = [*(field.source for field in self.fields), *LINEAGE]
        missing_columns = [
            name for name in required_columns if name not in raw_df.columns
        ]
        if missing_columns:
            raise MissingColumnsError(self.name, missing_columns)
        return raw_df
