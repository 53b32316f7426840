import os
from pathlib import Path

import pytest

from farehouse.llm.queries import TOKENIZER_NAME
from farehouse.operators.joins import BROADCAST_ROWS_SETTING


@pytest.fixture(scope="session")
def tokenizer_file() -> str:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.fail(
            f"Set TOKENIZER_DIR to the folder that holds {TOKENIZER_NAME}",
            pytrace=False,
        )
    return str(Path(os.environ["TOKENIZER_DIR"]) / TOKENIZER_NAME)


@pytest.fixture(params=["broadcast", "shuffled"])
def join_route(request, configure) -> None:
    """Run a test with the defaults, then with broadcast joins disabled."""
    if request.param == "shuffled":
        configure(
            {BROADCAST_ROWS_SETTING: -1, "spark.sql.autoBroadcastJoinThreshold": -1}
        )
