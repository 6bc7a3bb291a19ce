import base64

import pytest
import tiktoken
from hypothesis import settings

from numeraire.llm.queries import BYTE_RANKS, resolve_tokenizer_file
from numeraire.locations import materialize
from tests.llm.samples import EDGE_CASE_ROWS, documents, add_clashing_columns

settings.register_profile("repeatable", deadline=None, derandomize=True, database=None)
settings.load_profile("repeatable")


@pytest.fixture(scope="session")
def odd_docs(spark):
    return materialize(
        add_clashing_columns(documents(spark, EDGE_CASE_ROWS)).repartition(2)
    )


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return materialize(odd_docs.where("false"))


@pytest.fixture(scope="session")
def split_pattern() -> str:
    return r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@pytest.fixture(scope="session")
def library_encoding(split_pattern) -> tiktoken.Encoding:
    lines = map(
        bytes.split, resolve_tokenizer_file(BYTE_RANKS).read_bytes().splitlines()
    )
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        "test", pat_str=split_pattern, mergeable_ranks=ranks, special_tokens={}
    )
