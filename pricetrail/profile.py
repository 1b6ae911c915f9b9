"""The fuel-price survey profile: column names, source header, value sets and defaults.

Every operator takes column names as parameters; these constants are the defaults
for the periodic retail fuel-price survey (one `;`-separated file per half-year).
"""

from __future__ import annotations

# Source header of a survey file, in file order, and the column name each maps to.
SOURCE_HEADER = (
    "Regiao - Sigla",
    "Estado - Sigla",
    "Municipio",
    "Revenda",
    "CNPJ da Revenda",
    "Nome da Rua",
    "Numero Rua",
    "Complemento",
    "Bairro",
    "Cep",
    "Produto",
    "Data da Coleta",
    "Valor de Venda",
    "Valor de Compra",
    "Unidade de Medida",
    "Bandeira",
)

RAW_COLUMNS = (
    "region",
    "state",
    "city",
    "station_name",
    "station_id",
    "street",
    "street_number",
    "address_extra",
    "district",
    "postal_code",
    "product",
    "collected_on",
    "sale_price",
    "purchase_price",
    "unit",
    "brand",
)

HEADER_TO_COLUMN = dict(zip(SOURCE_HEADER, RAW_COLUMNS))

# Batch tag of a raw row (file name without its extension) and the file it came from.
BATCH = "batch"
SOURCE_FILE = "source_file"

DATE_COLUMN = "collected_on"
PRICE_COLUMNS = ("sale_price", "purchase_price")
TYPED_COLUMNS = (DATE_COLUMN, *PRICE_COLUMNS)
PARTITION_COLUMNS = ("year", "month")
SILVER_COLUMNS = (*RAW_COLUMNS, *PARTITION_COLUMNS)

# Day-first date format of the survey files.
DATE_FORMAT = "dd/MM/yyyy"

# The station entity: its key and the attributes kept in the station table.
STATION_KEY = "station_id"
STATION_COLUMNS = (
    "region",
    "state",
    "city",
    "station_name",
    "station_id",
    "street",
    "street_number",
    "address_extra",
    "district",
    "postal_code",
    "brand",
)
# Tie-break of the latest-row choice: the other ten station columns, in table order.
STATION_TIE_COLUMNS = tuple(c for c in STATION_COLUMNS if c != STATION_KEY)

# A price series is one (station, product); ties within a day are broken by the price,
# then by the remaining input columns in table order.
SERIES_KEYS = ("station_id", "product")
SERIES_TIE_COLUMNS = tuple(
    c for c in RAW_COLUMNS if c not in (*SERIES_KEYS, DATE_COLUMN, "sale_price")
)

HISTORY_LAG_COLUMNS = ("prev_sale_price", "prev_collected_on", "days_since_prev")
HISTORY_COLUMNS = (*RAW_COLUMNS, *HISTORY_LAG_COLUMNS, *PARTITION_COLUMNS)

# Column order of the published warehouse fact table.
WAREHOUSE_HISTORY_COLUMNS = (
    *STATION_COLUMNS,
    "product",
    "unit",
    "collected_on",
    "purchase_price",
    "sale_price",
    "prev_sale_price",
    "prev_collected_on",
    "days_since_prev",
)
WAREHOUSE_STATION_COLUMNS = STATION_COLUMNS

# Allowed values of the categorical survey columns.
PRODUCTS = ("DIESEL", "DIESEL S10", "ETANOL", "GASOLINA", "GASOLINA ADITIVADA", "GNV")
REGIONS = ("CO", "N", "NE", "S", "SE")
STATES = (
    "AC", "AL", "AM", "AP", "BA", "CE", "DF", "ES", "GO", "MA", "MG", "MS", "MT", "PA",
    "PB", "PE", "PI", "PR", "RJ", "RN", "RO", "RR", "RS", "SC", "SE", "SP", "TO",
)

# Columns that must never be empty in a delivered file.
REQUIRED_COLUMNS = (
    "region",
    "state",
    "city",
    "station_name",
    "station_id",
    "postal_code",
    "product",
    "collected_on",
    "sale_price",
    "brand",
)
ROWS_PER_FILE = (100_000, 1_000_000)

# Default selections of the dashboard filters.
DEFAULT_PRODUCTS = ("DIESEL", "DIESEL S10", "GASOLINA", "GASOLINA ADITIVADA")
DEFAULT_BRANDS = ("BRANCA", "IPIRANGA", "RAIZEN", "VIBRA ENERGIA", "PETROBRAS DISTRIBUIDORA S.A.")
# Brands of the per-state brand-mix panel, matched exactly.
MATRIX_BRANDS = ("RAIZEN", "BRANCA", "VIBRA")
UNBRANDED = "BRANCA"
DEFAULT_DATE_RANGE = ("2021-01-03", "2022-04-25")

ETHANOL = "ETANOL"
GASOLINE = "GASOLINA"
# Ethanol pays off when it costs at most this share of the gasoline price.
ETHANOL_PARITY = 0.7
