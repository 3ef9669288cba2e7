"""Data layout of the card-statement warehouse.

Column names, Portuguese labels and table layouts are part of the stored
data and are kept as the warehouse's users know them.  Python names are
English.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

# Header names of a statement file, in the standard order.
STANDARD_HEADER = [
    "Data de Compra",
    "Nome no Cartão",
    "Final do Cartão",
    "Categoria",
    "Descrição",
    "Parcela",
    "Valor (em US$)",
    "Cotação (em R$)",
    "Valor (em R$)",
]

# The two foreign-currency columns that older statement layouts lack.
FOREIGN_CURRENCY_HEADER = ["Valor (em US$)", "Cotação (em R$)"]

# Column name of each header field once a line is bound by name.
RAW_COLUMNS = [
    "data_de_compra",
    "nome_no_cartao",
    "final_do_cartao",
    "categoria",
    "descricao",
    "parcela",
    "valor_em_usd",
    "cotacao_em_rs",
    "valor_em_rs",
]
HEADER_TO_COLUMN = dict(zip(STANDARD_HEADER, RAW_COLUMNS))
FOREIGN_CURRENCY_COLUMNS = ["valor_em_usd", "cotacao_em_rs"]

RAW_SCHEMA = T.StructType([T.StructField(c, T.StringType(), True) for c in RAW_COLUMNS])

# Landing tables: the delivery manifest and the lines of delivered files.
MANIFEST_SCHEMA = T.StructType(
    [
        T.StructField("id_entrega", T.LongType()),
        T.StructField("caminho", T.StringType()),
        T.StructField("nome_arquivo", T.StringType()),
        T.StructField("conta", T.LongType()),
        T.StructField("data_fatura", T.DateType()),
        T.StructField("recebido_em", T.TimestampType()),
        T.StructField("cabecalho", T.StringType()),
    ]
)
LINES_SCHEMA = T.StructType(
    [T.StructField("id_entrega", T.LongType()), T.StructField("linha", T.IntegerType())]
    + list(RAW_SCHEMA.fields)
)

# Header layouts of a delivered file.
LAYOUT_STANDARD = "padrao"
LAYOUT_REORDERED = "reordenado"
LAYOUT_NO_FOREIGN_CURRENCY = "sem_moeda_estrangeira"
LAYOUT_INVALID = "invalido"

# Field values that the statement reader treats as missing: the default
# missing-value markers of common CSV tooling, matched exactly.
NULL_TOKENS = [
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
]

# Portuguese weekday names, Monday first.
WEEKDAY_NAMES = [
    "Segunda-feira",
    "Terça-feira",
    "Quarta-feira",
    "Quinta-feira",
    "Sexta-feira",
    "Sábado",
    "Domingo",
]

# Portuguese month names, January first.
MONTH_NAMES = [
    "Janeiro",
    "Fevereiro",
    "Março",
    "Abril",
    "Maio",
    "Junho",
    "Julho",
    "Agosto",
    "Setembro",
    "Outubro",
    "Novembro",
    "Dezembro",
]

# Defaults written where a field is missing.
DEFAULT_HOLDER = "Não informado"
DEFAULT_CARD = "0000"
DEFAULT_CATEGORY = "Não categorizado"
DEFAULT_MERCHANT = "Não informado"
DEFAULT_INSTALLMENT = "Única"

# Exact money types of the warehouse.
AMOUNT = T.DecimalType(12, 2)
RATE = T.DecimalType(8, 4)
TOTAL = T.DecimalType(22, 2)

DIM_DATE = "dim_data"
DIM_CARD = "dim_titular"
DIM_CATEGORY = "dim_categoria"
DIM_MERCHANT = "dim_estabelecimento"
FACT = "fato_transacao"
WAREHOUSE_TABLES = [DIM_DATE, DIM_CARD, DIM_CATEGORY, DIM_MERCHANT, FACT]


@dataclass(frozen=True)
class Column:
    name: str
    dtype: T.DataType
    nullable: bool = False
    max_length: int | None = None


@dataclass(frozen=True)
class TableSpec:
    name: str
    columns: tuple[Column, ...]
    surrogate_key: str
    natural_key: tuple[str, ...] = ()

    @property
    def schema(self) -> T.StructType:
        return T.StructType([T.StructField(c.name, c.dtype, True) for c in self.columns])

    @property
    def column_names(self) -> list[str]:
        return [c.name for c in self.columns]


TABLES: dict[str, TableSpec] = {
    DIM_DATE: TableSpec(
        DIM_DATE,
        (
            Column("id_data", T.IntegerType()),
            Column("data_compra", T.DateType()),
            Column("dia", T.IntegerType()),
            Column("mes", T.IntegerType()),
            Column("trimestre", T.IntegerType()),
            Column("ano", T.IntegerType()),
            Column("dia_semana", T.IntegerType()),
            Column("nome_dia", T.StringType(), max_length=20),
            Column("nome_mes", T.StringType(), max_length=20),
        ),
        "id_data",
        ("data_compra",),
    ),
    DIM_CARD: TableSpec(
        DIM_CARD,
        (
            Column("id_titular", T.LongType()),
            Column("nome_titular", T.StringType(), max_length=100),
            Column("final_cartao", T.StringType(), max_length=4),
        ),
        "id_titular",
        ("nome_titular", "final_cartao"),
    ),
    DIM_CATEGORY: TableSpec(
        DIM_CATEGORY,
        (
            Column("id_categoria", T.IntegerType()),
            Column("nome_categoria", T.StringType(), max_length=200),
        ),
        "id_categoria",
        ("nome_categoria",),
    ),
    DIM_MERCHANT: TableSpec(
        DIM_MERCHANT,
        (
            Column("id_estabelecimento", T.LongType()),
            Column("nome_estabelecimento", T.StringType(), max_length=200),
        ),
        "id_estabelecimento",
        ("nome_estabelecimento",),
    ),
    FACT: TableSpec(
        FACT,
        (
            Column("id_transacao", T.LongType()),
            Column("id_data", T.IntegerType()),
            Column("id_titular", T.LongType()),
            Column("id_categoria", T.IntegerType()),
            Column("id_estabelecimento", T.LongType()),
            Column("valor_brl", AMOUNT),
            Column("valor_usd", AMOUNT),
            Column("cotacao", RATE),
            Column("parcela_texto", T.StringType(), max_length=20),
            Column("num_parcela", T.IntegerType(), nullable=True),
            Column("total_parcelas", T.IntegerType(), nullable=True),
            Column("arquivo_origem", T.StringType(), max_length=50),
        ),
        "id_transacao",
    ),
}

# Foreign keys of the fact: fact column -> dimension table.
FACT_FOREIGN_KEYS = {
    "id_data": DIM_DATE,
    "id_titular": DIM_CARD,
    "id_categoria": DIM_CATEGORY,
    "id_estabelecimento": DIM_MERCHANT,
}
