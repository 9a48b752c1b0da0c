import pytest
import tiktoken

from tests.llm.corpora import make_edge_case_documents, write_documents
from tilth.llm.ranks import SPLIT_PATTERN, read_ranks


@pytest.fixture(scope="session")
def odd_corpus(tmp_path_factory):
    return write_documents(tmp_path_factory.mktemp("odd"), make_edge_case_documents())


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory):
    return write_documents(tmp_path_factory.mktemp("empty"), [])


@pytest.fixture(scope="session", params=["medium_dir", "odd_corpus", "empty_corpus"])
def corpus(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def tokenizer():
    ranks = read_ranks()
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
