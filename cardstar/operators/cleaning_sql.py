"""The cleaning rules stated once more as DuckDB SQL over the landing tables.

An independent statement of the same rules as ``cleaning`` and ``star``,
used by the tests to check the Spark operators.  Each constant is one
SELECT over views named ``statement_files`` and ``statement_lines`` (and
the stored ``dim_*`` tables where it resolves keys).
"""

from __future__ import annotations

from cardstar.schema import (
    DEFAULT_CARD,
    DEFAULT_CATEGORY,
    DEFAULT_HOLDER,
    DEFAULT_INSTALLMENT,
    DEFAULT_MERCHANT,
    FOREIGN_CURRENCY_HEADER,
    MONTH_NAMES,
    NULL_TOKENS,
    RAW_COLUMNS,
    STANDARD_HEADER,
    WEEKDAY_NAMES,
)

_WS = r"[\t\n\x0B\f\r\x1C-\x1F\x{85}\pZ]"
_NUMBER = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"


def _quote(s: str) -> str:
    return "'" + s.replace("'", "''") + "'"


def _list(values: list[str]) -> str:
    return "[" + ", ".join(_quote(v) for v in values) + "]"


def _strip(x: str) -> str:
    return f"regexp_replace({x}, '^{_WS}+|{_WS}+$', '', 'g')"


def _amount(x: str, dtype: str) -> str:
    dotted = f"replace({x}, ',', '.')"
    return (
        f"CAST(CASE WHEN {x} IS NULL OR {x} IN ('', '-') THEN 0 "
        f"WHEN regexp_full_match({dotted}, '{_NUMBER}') THEN CAST({dotted} AS {dtype}) "
        f"ELSE 0 END AS {dtype})"
    )


def _part(x: str, group: int) -> str:
    return (
        f"CASE WHEN lower({x}) = 'única' THEN 1 "
        f"WHEN regexp_full_match({x}, '[0-9]+/[0-9]+') "
        f"THEN TRY_CAST(regexp_extract({x}, '^([0-9]+)/([0-9]+)$', {group}) AS INTEGER) END"
    )


_NO_FX = _list([h for h in STANDARD_HEADER if h not in FOREIGN_CURRENCY_HEADER])
_TOKENS = ", ".join(_quote(t) for t in NULL_TOKENS)
_WEEKDAYS = _list(WEEKDAY_NAMES)
_MONTHS = _list(MONTH_NAMES)


def _raw(c: str) -> str:
    if c in ("valor_em_usd", "cotacao_em_rs"):
        return (
            f"CASE WHEN list_sort(string_split(f.cabecalho, ';')) = list_sort({_NO_FX}) "
            f"THEN NULL ELSE l.{c} END AS {c}"
        )
    return f"l.{c}"


_CONTEXT = "id_entrega, caminho, nome_arquivo, conta, data_fatura, linha"

CURRENT_LINES_CTE = f"""
current_files AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY caminho ORDER BY recebido_em DESC, id_entrega DESC) AS rn
    FROM statement_files
  ) WHERE rn = 1
),
scan AS (
  SELECT l.id_entrega, f.caminho, f.nome_arquivo, f.conta, f.data_fatura, l.linha,
         {", ".join(_raw(c) for c in RAW_COLUMNS)}
  FROM statement_lines l JOIN current_files f ON l.id_entrega = f.id_entrega
),
tokens AS (
  SELECT {_CONTEXT}, data_de_compra AS data_bruta,
         {", ".join(f"CASE WHEN {c} IN ({_TOKENS}) THEN NULL ELSE {c} END AS {c}" for c in RAW_COLUMNS)}
  FROM scan
),
trimmed AS (
  SELECT {_CONTEXT}, data_bruta, {", ".join(f"{_strip(c)} AS {c}" for c in RAW_COLUMNS)}
  FROM tokens
),
typed AS (
  SELECT *,
    CASE WHEN regexp_full_match(data_de_compra, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}')
         THEN try_strptime(data_de_compra, '%d/%m/%Y')::DATE END AS data_compra,
    regexp_replace(descricao, '^"+|"+$', '', 'g') AS sem_aspas,
    coalesce(parcela, {_quote(DEFAULT_INSTALLMENT)}) AS parcela_texto
  FROM trimmed
),
cleaned AS (
  SELECT id_entrega, linha, caminho, nome_arquivo, conta, data_fatura, data_bruta,
    nome_arquivo AS arquivo_origem, data_compra,
    CAST(dayofmonth(data_compra) AS INTEGER) AS dia, CAST(month(data_compra) AS INTEGER) AS mes,
    CAST(quarter(data_compra) AS INTEGER) AS trimestre, CAST(year(data_compra) AS INTEGER) AS ano,
    CAST(isodow(data_compra) - 1 AS INTEGER) AS dia_semana,
    {_WEEKDAYS}[isodow(data_compra)] AS nome_dia, {_MONTHS}[month(data_compra)] AS nome_mes,
    coalesce(nome_no_cartao, {_quote(DEFAULT_HOLDER)}) AS nome_titular,
    coalesce(final_do_cartao, {_quote(DEFAULT_CARD)}) AS final_cartao,
    CASE WHEN categoria IS NULL OR categoria IN ('', '-') THEN {_quote(DEFAULT_CATEGORY)}
         ELSE categoria END AS nome_categoria,
    CASE WHEN sem_aspas IS NULL OR sem_aspas IN ('', '-') THEN {_quote(DEFAULT_MERCHANT)}
         ELSE sem_aspas END AS nome_estabelecimento,
    {_amount("valor_em_rs", "DECIMAL(12,2)")} AS valor_brl,
    {_amount("valor_em_usd", "DECIMAL(12,2)")} AS valor_usd,
    {_amount("cotacao_em_rs", "DECIMAL(8,4)")} AS cotacao,
    parcela_texto, {_part("parcela_texto", 1)} AS num_parcela, {_part("parcela_texto", 2)} AS total_parcelas,
    nome_no_cartao IS NULL AS titular_ausente, final_do_cartao IS NULL AS cartao_ausente,
    (categoria IS NULL OR categoria IN ('', '-')) AS categoria_ausente,
    (sem_aspas IS NULL OR sem_aspas IN ('', '-')) AS estabelecimento_ausente,
    (valor_em_rs IS NOT NULL AND valor_em_rs NOT IN ('', '-')
     AND NOT regexp_full_match(replace(valor_em_rs, ',', '.'), '{_NUMBER}')) AS valor_invalido
  FROM typed
),
staging AS (SELECT * FROM cleaned WHERE data_compra IS NOT NULL)
"""


def over_current_lines(select: str) -> str:
    """A SELECT over the current-line views: scan, tokens, trimmed, cleaned, staging."""
    return f"WITH {CURRENT_LINES_CTE} {select}"


_RAW = ", ".join(RAW_COLUMNS)
_STAGING = (
    "id_entrega, linha, arquivo_origem, data_compra, dia, mes, trimestre, ano, dia_semana, "
    "nome_dia, nome_mes, nome_titular, final_cartao, nome_categoria, nome_estabelecimento, "
    "valor_brl, valor_usd, cotacao, parcela_texto, num_parcela, total_parcelas"
)

STATEMENT_CSV_SCAN_SQL = over_current_lines(f"SELECT id_entrega, caminho, nome_arquivo, linha, {_RAW} FROM scan")
SOURCE_FILE_LINEAGE_SQL = over_current_lines(
    "SELECT id_entrega, linha, regexp_extract(caminho, '([^/]*)$', 1) AS arquivo_origem FROM scan"
)
NULL_TOKENS_SQL = over_current_lines(f"SELECT id_entrega, linha, {_RAW} FROM tokens")
TRIM_TEXT_SQL = over_current_lines(f"SELECT id_entrega, linha, {_RAW} FROM trimmed")
PARSE_PURCHASE_DATE_SQL = over_current_lines("SELECT id_entrega, linha, data_compra FROM cleaned")
REJECT_INVALID_DATES_SQL = over_current_lines(
    "SELECT id_entrega, linha, arquivo_origem, data_bruta AS data_de_compra FROM cleaned "
    "WHERE data_compra IS NULL"
)
CALENDAR_PARTS_SQL = over_current_lines(
    "SELECT DISTINCT data_compra, dia, mes, trimestre, ano, dia_semana FROM staging"
)
CALENDAR_NAMES_SQL = over_current_lines("SELECT DISTINCT data_compra, nome_dia, nome_mes FROM staging")
CLEAN_HOLDER_SQL = over_current_lines("SELECT id_entrega, linha, nome_titular FROM cleaned")
CLEAN_CARD_SQL = over_current_lines("SELECT id_entrega, linha, final_cartao FROM cleaned")
CLEAN_CATEGORY_SQL = over_current_lines("SELECT id_entrega, linha, nome_categoria FROM cleaned")
CLEAN_MERCHANT_SQL = over_current_lines("SELECT id_entrega, linha, nome_estabelecimento FROM cleaned")
PARSE_AMOUNTS_SQL = over_current_lines("SELECT id_entrega, linha, valor_brl, valor_usd, cotacao FROM cleaned")
DEFAULT_INSTALLMENT_SQL = over_current_lines("SELECT id_entrega, linha, parcela_texto FROM cleaned")
PARSE_INSTALLMENT_SQL = over_current_lines("SELECT id_entrega, linha, num_parcela, total_parcelas FROM cleaned")
CLEAN_STATEMENTS_SQL = over_current_lines(f"SELECT {_STAGING} FROM staging")
LINE_QUALITY_FLAGS_SQL = over_current_lines(
    """
SELECT id_entrega, linha, flags FROM (
  SELECT id_entrega, linha, list_filter([
      CASE WHEN data_compra IS NULL THEN 'data_invalida' END,
      CASE WHEN titular_ausente THEN 'titular_ausente' END,
      CASE WHEN cartao_ausente THEN 'cartao_ausente' END,
      CASE WHEN categoria_ausente THEN 'categoria_ausente' END,
      CASE WHEN estabelecimento_ausente THEN 'estabelecimento_ausente' END,
      CASE WHEN valor_invalido THEN 'valor_invalido' END,
      CASE WHEN num_parcela IS NULL THEN 'parcela_invalida' END], lambda x: x IS NOT NULL) AS flags
  FROM cleaned
) WHERE len(flags) > 0
"""
)

_DIM_DATE = """
SELECT CAST(row_number() OVER (ORDER BY data_compra) AS INTEGER) AS id_data,
       data_compra, dia, mes, trimestre, ano, dia_semana, nome_dia, nome_mes
FROM (SELECT DISTINCT data_compra, dia, mes, trimestre, ano, dia_semana, nome_dia, nome_mes FROM staging)
"""
_DIM_CARD = """
SELECT row_number() OVER (ORDER BY nome_titular, final_cartao) AS id_titular, nome_titular, final_cartao
FROM (SELECT DISTINCT nome_titular, final_cartao FROM staging)
"""
_DIM_CATEGORY = """
SELECT CAST(row_number() OVER (ORDER BY nome_categoria) AS INTEGER) AS id_categoria, nome_categoria
FROM (SELECT DISTINCT nome_categoria FROM staging)
"""
_DIM_MERCHANT = """
SELECT row_number() OVER (ORDER BY nome_estabelecimento) AS id_estabelecimento, nome_estabelecimento
FROM (SELECT DISTINCT nome_estabelecimento FROM staging)
"""
DIM_DATE_SQL = over_current_lines(_DIM_DATE)
DIM_CARD_SQL = over_current_lines(_DIM_CARD)
DIM_CATEGORY_SQL = over_current_lines(_DIM_CATEGORY)
DIM_MERCHANT_SQL = over_current_lines(_DIM_MERCHANT)

FACT_TRANSACTIONS_SQL = over_current_lines(
    f"""
, nd AS ({_DIM_DATE}), nc AS ({_DIM_CARD}), ng AS ({_DIM_CATEGORY}), nm AS ({_DIM_MERCHANT})
SELECT row_number() OVER (ORDER BY s.arquivo_origem, s.caminho, s.linha) AS id_transacao,
       nd.id_data, nc.id_titular, ng.id_categoria, nm.id_estabelecimento,
       s.valor_brl, s.valor_usd, s.cotacao, s.parcela_texto, s.num_parcela, s.total_parcelas,
       s.arquivo_origem
FROM staging s
JOIN nd ON s.data_compra = nd.data_compra
JOIN nc ON s.nome_titular = nc.nome_titular AND s.final_cartao = nc.final_cartao
JOIN ng ON s.nome_categoria = ng.nome_categoria
JOIN nm ON s.nome_estabelecimento = nm.nome_estabelecimento
"""
)

_RESOLVED = """
SELECT s.id_entrega, s.linha,
       (SELECT min(d.id_data) FROM dim_data d WHERE d.data_compra = s.data_compra) AS id_data,
       (SELECT min(t.id_titular) FROM dim_titular t
         WHERE t.nome_titular = s.nome_titular AND t.final_cartao = s.final_cartao) AS id_titular,
       (SELECT min(c.id_categoria) FROM dim_categoria c WHERE c.nome_categoria = s.nome_categoria) AS id_categoria,
       (SELECT min(e.id_estabelecimento) FROM dim_estabelecimento e
         WHERE e.nome_estabelecimento = s.nome_estabelecimento) AS id_estabelecimento
FROM staging s
"""
RESOLVE_FOREIGN_KEYS_SQL = over_current_lines(_RESOLVED)
UNRESOLVED_KEY_COUNTS_SQL = over_current_lines(
    f"""
SELECT count(*) AS qtd_linhas,
       count(*) FILTER (WHERE id_data IS NULL) AS sem_data,
       count(*) FILTER (WHERE id_titular IS NULL) AS sem_titular,
       count(*) FILTER (WHERE id_categoria IS NULL) AS sem_categoria,
       count(*) FILTER (WHERE id_estabelecimento IS NULL) AS sem_estabelecimento,
       count(*) FILTER (WHERE id_data IS NULL OR id_titular IS NULL OR id_categoria IS NULL
                        OR id_estabelecimento IS NULL) AS sem_alguma
FROM ({_RESOLVED})
"""
)
DROP_UNRESOLVED_SQL = over_current_lines(
    f"""
SELECT * FROM ({_RESOLVED})
WHERE id_data IS NOT NULL AND id_titular IS NOT NULL AND id_categoria IS NOT NULL
  AND id_estabelecimento IS NOT NULL
"""
)
