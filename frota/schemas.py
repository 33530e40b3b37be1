"""Schema definitions for the input tables and the CSV snapshots that feed them."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
INT = IntegerType()
BIGINT = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
DATE = DateType()
INSTANT = TimestampType()


def _schema(*base_schemas: StructType, **columns: DataType) -> StructType:
    base_fields = [field for schema in base_schemas for field in schema.fields]
    return StructType(
        base_fields + [StructField(name, dtype) for name, dtype in columns.items()]
    )


LINEAGE = _schema(origem_arquivo=TEXT, data_ingestao=INSTANT)

PRICE_SNAPSHOT = _schema(
    marca=TEXT,
    modelo=TEXT,
    ano=BIGINT,
    combustivel=TEXT,
    valor=TEXT,
    data_consulta=TEXT,
)

THEFT_SNAPSHOT = _schema(
    marca=TEXT,
    modelo_susep=TEXT,
    indice_roubo_percentual=DOUBLE,
    veiculos_expostos=DOUBLE,
    numero_sinistros=DOUBLE,
    data_extracao=INSTANT,
)

# Raw theft dumps store name, index, exposure and claims as pt-BR text in positional columns.
THEFT_FILE = _schema(THEFT_SNAPSHOT, col_0=TEXT, col_1=TEXT, col_2=TEXT, col_3=TEXT)

QUOTE_FILE = _schema(
    modelo=TEXT, seguradora=TEXT, valor_seguro=TEXT, franquia=TEXT, observacao=TEXT
)

RUN_LOG = _schema(
    run_id=TEXT,
    job=TEXT,
    status=TEXT,
    started_at=INSTANT,
    ended_at=INSTANT,
    error_message=TEXT,
)

INPUT_TABLES = {
    "raw_fipe": _schema(PRICE_SNAPSHOT, LINEAGE),
    "raw_susep": _schema(THEFT_FILE, LINEAGE),
    "raw_seguros": _schema(
        oferta_id=BIGINT,
        modelo=TEXT,
        ano_modelo=BIGINT,
        seguradora=TEXT,
        valor_seguro=TEXT,
        franquia=TEXT,
        vigencia_inicio=DATE,
        vigencia_fim=DATE,
        coberturas=TEXT,
        classe_bonus=INT,
        uf=TEXT,
        placa=TEXT,
        cpf=TEXT,
        observacao=TEXT,
        origem_arquivo=TEXT,
        data_ingestao=INSTANT,
    ),
    "landed_files": _schema(file_path=TEXT, modified_at=INSTANT, file_text=TEXT),
    "api_responses": _schema(
        response_id=BIGINT,
        crawl_id=BIGINT,
        endpoint=TEXT,
        edition=INT,
        vehicle_type=INT,
        brand_code=TEXT,
        model_code=TEXT,
        model_year=INT,
        fuel_code=INT,
        status=INT,
        body=TEXT,
        fetched_at=INSTANT,
    ),
    "risk_pages": _schema(page_id=BIGINT, url=TEXT, html=TEXT, fetched_at=INSTANT),
    "run_log": RUN_LOG,
    "match_reviews": _schema(
        review_id=BIGINT,
        susep_marca=TEXT,
        susep_modelo=TEXT,
        fipe_marca=TEXT,
        fipe_modelo=TEXT,
        aprovado=BOOLEAN,
        revisado_em=INSTANT,
    ),
}
