"""Landing zone: the delivery manifest and the lines of delivered files.

A delivery is one arrival of a statement file.  The manifest may list a
delivery twice (at-least-once listing), and a path may be delivered again
later; the latest delivery of a path (by arrival time, then delivery id)
replaces the earlier ones.  Lines are already bound to the header by name.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardstar.functions.text import sql_string
from cardstar.schema import (
    FOREIGN_CURRENCY_COLUMNS,
    FOREIGN_CURRENCY_HEADER,
    LAYOUT_INVALID,
    LAYOUT_NO_FOREIGN_CURRENCY,
    LAYOUT_REORDERED,
    LAYOUT_STANDARD,
    RAW_COLUMNS,
    STANDARD_HEADER,
)


class NoStatementsError(RuntimeError):
    """No statement delivery was found."""


class InvalidHeaderError(RuntimeError):
    """A current delivery has a header that cannot be bound to the raw schema."""


def _names_sql(values: list[str]) -> str:
    return "array(" + ", ".join(sql_string(v) for v in values) + ")"


_STANDARD = _names_sql(STANDARD_HEADER)
_WITHOUT_FX = _names_sql([h for h in STANDARD_HEADER if h not in FOREIGN_CURRENCY_HEADER])


def header_layout_sql(header: str) -> tuple[str, str]:
    """SQL for (layout, missing standard names) of a ``;``-separated header line."""
    names = f"split({header}, ';', -1)"
    layout = (
        f"CASE WHEN {names} = {_STANDARD} THEN '{LAYOUT_STANDARD}' "
        f"WHEN array_sort({names}) = array_sort({_STANDARD}) THEN '{LAYOUT_REORDERED}' "
        f"WHEN array_sort({names}) = array_sort({_WITHOUT_FX}) THEN '{LAYOUT_NO_FOREIGN_CURRENCY}' "
        f"ELSE '{LAYOUT_INVALID}' END"
    )
    missing = f"filter({_STANDARD}, n -> NOT array_contains({names}, n))"
    return layout, missing


def unique_deliveries(files: DataFrame) -> DataFrame:
    """Manifest with repeated listings of a delivery counted once."""
    return files.dropDuplicates(["id_entrega"])


def header_layouts(files: DataFrame) -> DataFrame:
    """Layout and missing standard columns of each delivery's header."""
    layout, missing = header_layout_sql("cabecalho")
    return unique_deliveries(files).selectExpr(
        "id_entrega", "caminho", f"{layout} AS layout", f"{missing} AS colunas_ausentes"
    )


def current_deliveries(files: DataFrame) -> DataFrame:
    """The latest delivery of each path, with its header layout.

    One window per path; a path has only a handful of deliveries, so no
    window partition grows with the data, and Spark keeps only the first
    row per path in each task before the shuffle.  Repeated listings of a
    delivery fall in the same path and collapse here too.
    """
    layout, missing = header_layout_sql("cabecalho")
    ranked = files.selectExpr(
        "*",
        "row_number() OVER (PARTITION BY caminho ORDER BY recebido_em DESC, id_entrega DESC) AS _rank",
    )
    return ranked.where("_rank = 1").selectExpr(
        *[f"`{c}`" for c in files.columns], f"{layout} AS layout", f"{missing} AS colunas_ausentes"
    )


def check_deliveries(current: DataFrame) -> None:
    """Fail when there is no delivery or a current one has an invalid header.

    One small aggregate over the manifest, never over the lines.
    """
    row = current.agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("layout") == LAYOUT_INVALID).alias("invalid"),
        F.min(F.when(F.col("layout") == LAYOUT_INVALID, F.col("caminho"))).alias("example"),
    ).first()
    if row["n"] == 0:
        raise NoStatementsError("no statement delivery found")
    if row["invalid"]:
        raise InvalidHeaderError(
            f"{row['invalid']} current deliveries have an invalid header, e.g. {row['example']}"
        )


def lines_of(deliveries: DataFrame, lines: DataFrame) -> DataFrame:
    """Lines restricted to the id range of ``deliveries`` (one small aggregate).

    Delivery ids grow with arrival, so a handful of new deliveries covers a
    narrow id range; the range filter reaches the Parquet scan, which skips
    row groups and files outside it instead of reading every line ever
    landed.  The join that follows still decides which lines belong.
    """
    bounds = deliveries.agg(F.min("id_entrega").alias("lo"), F.max("id_entrega").alias("hi")).first()
    if bounds["lo"] is None:
        return lines.where(F.lit(False))
    return lines.where(F.col("id_entrega").between(bounds["lo"], bounds["hi"]))


def current_lines(files: DataFrame, lines: DataFrame, check: str | None = "lazy") -> DataFrame:
    """Raw lines of every current delivery, tagged with their file.

    Nothing is trimmed or parsed.  Files in the layout without the foreign
    currency columns get NULL there.  Lines of superseded deliveries, and
    lines whose delivery is not in the manifest, are left out.

    ``check`` is ``"eager"`` to verify the manifest first (no delivery, or an
    invalid header, raises at once), ``"lazy"`` to raise only when a line
    of a delivery with an invalid header is read, or None.
    """
    current = current_deliveries(files)
    if check == "eager":
        check_deliveries(current)
    tagged = lines.join(
        current.select("id_entrega", "caminho", "nome_arquivo", "conta", "data_fatura", "layout"),
        "id_entrega",
    )
    guard = (
        f"CASE WHEN layout = '{LAYOUT_INVALID}' "
        "THEN raise_error(concat('invalid statement header in ', caminho)) ELSE true END"
    )
    if check:
        tagged = tagged.where(guard)
    raw = [
        f"CASE WHEN layout = '{LAYOUT_NO_FOREIGN_CURRENCY}' THEN NULL ELSE {c} END AS {c}"
        if c in FOREIGN_CURRENCY_COLUMNS
        else c
        for c in RAW_COLUMNS
    ]
    return tagged.selectExpr(
        "id_entrega", "caminho", "nome_arquivo", "conta", "data_fatura", "linha", *raw
    )


SCAN_COLUMNS = ["id_entrega", "caminho", "nome_arquivo", "linha", *RAW_COLUMNS]


def statement_scan(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Current lines with the fixed raw schema, bound by name, tagged with their file."""
    return current_lines(files, lines, check="eager").select(*SCAN_COLUMNS)


def base_name(path: Column) -> Column:
    """Text after the last ``/`` of a path."""
    return F.regexp_extract(path, r"([^/]*)$", 1)
