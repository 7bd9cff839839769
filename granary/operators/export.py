"""Export a report as semicolon-separated text for spreadsheet users.

Nested reports are flattened first: struct fields become ``parent_child``
columns, an array of structs becomes one row per element with the parent's
fields repeated, and any other array is written as JSON text.  Text cells that
start with ``=``, ``+``, ``-`` or ``@`` get a leading apostrophe so that a
spreadsheet does not run them as formulas; numbers are left alone.  A line
break inside a cell is written as CRLF, like the ends of the lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructType

FORMULA_START = r"^\s*[=+\-@]"


def flatten(df: DataFrame) -> DataFrame:
    """Flatten structs and arrays until only scalar columns remain."""
    while True:
        fields = df.schema.fields
        nested = [f for f in fields if isinstance(f.dataType, (StructType, ArrayType))]
        if not nested:
            return df
        f = nested[0]
        if isinstance(f.dataType, ArrayType) and isinstance(f.dataType.elementType, StructType):
            df = df.withColumn(f.name, F.explode_outer(f.name))
        elif isinstance(f.dataType, ArrayType):
            df = df.withColumn(f.name, F.to_json(f.name))
        else:
            inner = [F.col(f"`{f.name}`.`{c.name}`").alias(f"{f.name}_{c.name}") for c in f.dataType.fields]
            cols = []
            for g in fields:
                cols.extend(inner if g.name == f.name else [F.col(f"`{g.name}`")])
            df = df.select(*cols)


def guard_formulas(df: DataFrame) -> DataFrame:
    """Prefix an apostrophe to text cells that a spreadsheet would read as a formula."""
    cols = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, StringType):
            c = F.when(c.rlike(FORMULA_START), F.concat(F.lit("'"), c)).otherwise(c).alias(f.name)
        cols.append(c)
    return df.select(*cols)


def unify_breaks(df: DataFrame) -> DataFrame:
    """Line breaks inside cells as single line feeds, which the writer turns into line ends."""
    return df.select(*[
        F.replace(F.col(f"`{f.name}`"), F.lit("\r\n"), F.lit("\n")).alias(f.name) if isinstance(f.dataType, StringType) else F.col(f"`{f.name}`")
        for f in df.schema
    ])


def export_csv(df: DataFrame, path: str, header: bool = True) -> str:
    """Write ``df`` flattened and guarded as ``;``-separated, CRLF-terminated text under ``path``.

    Spark writes one part file per partition, each with its own header line.
    """
    out = unify_breaks(guard_formulas(flatten(df)))
    (
        out.write.mode("errorifexists")
        .option("sep", ";")
        .option("lineSep", "\r\n")
        .option("header", str(header).lower())
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("quoteAll", "false")
        .option("emptyValue", "")
        .option("dateFormat", "yyyy-MM-dd")
        .option("timestampFormat", "yyyy-MM-dd HH:mm:ss")
        .csv(path)
    )
    return path
