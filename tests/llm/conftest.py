import os

import pytest
from tokenizers import Tokenizer

from frota import settings
from frota.llm.columns import BROADCAST_ROWS
from frota.llm.embedding_dedup import VECTORS_PER_BLOCK
from frota.llm.simhash import POINTS_PER_BLOCK
from tests.support import session_with_conf

LARGE_CORPUS_CONF = {
    settings.ROWS_PER_TASK.key: 20,
    BROADCAST_ROWS.key: 0,
    POINTS_PER_BLOCK.key: 4,
    VECTORS_PER_BLOCK.key: 40,
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.execution.arrow.maxRecordsPerBatch": 17,
}


@pytest.fixture(scope="package")
def strained(spark):
    """Return a session with size-based broadcasts disabled and low salting and tiling thresholds."""
    return session_with_conf(spark, LARGE_CORPUS_CONF)


@pytest.fixture(scope="package")
def source(data_dir):
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="package")
def library():
    return Tokenizer.from_file(f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json")
