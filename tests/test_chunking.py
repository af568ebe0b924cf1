import pyarrow as pa
import pytest
from hypothesis import settings
from hypothesis import strategies as st
from factmill.settings import ChunkingSettings
from tests.support import frame

TEXT_WITH_HEADING = "intro\nITEM 1. Biz\nbody"

FRAGMENTS = [
    "a",
    "bcd",
    " ",
    "\n",
    "\n\n",
    ". ",
    ", ",
    "\nItem 2. Risk",
    "\N{NO-BREAK SPACE}",
    "年",
]
texts = st.lists(st.sampled_from(FRAGMENTS), max_size=80).map("".join)


@pytest.mark.parametrize(("size", "overlap"), [(10, 6), (10, -1), (0, 0)])
def test_rejects_invalid_chunk_size_or_overlap(size, overlap):
    with pytest.raises(ValueError):
        ChunkingSettings(size, overlap)
