"""Corpus fixtures covering sample data, edge cases and empty tables."""

import pyarrow as pa
import pytest

from tests.llm.corpora import DOCUMENTS_SCHEMA, make_edge_case_documents, write_corpus


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    urls = [
        None,
        "",
        "no scheme",
        "http://",
        "://Com",
        "HTTP://WWW.Example.COM/en/É?x=/en/#y",
        "a://b://net/es/",
    ]
    urls += [
        "http://example.com/en",
        "http://badexample.com/en/",
        "http://x.net/fr/\n#",
        "http://x.net?/fr/",
    ] * 2
    pages = pa.table({"page_id": [*range(len(urls) - 1), None], "url": urls})
    return write_corpus(
        tmp_path_factory.mktemp("odd"), make_edge_case_documents(), pages=pages
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    pages = pa.schema({"page_id": "int64", "url": "string"}).empty_table()
    embeddings = pa.schema(
        {"vec_id": "int64", "embedding": pa.list_(pa.float32())}
    ).empty_table()
    return write_corpus(
        tmp_path_factory.mktemp("empty"),
        DOCUMENTS_SCHEMA.empty_table(),
        pages=pages,
        embeddings=embeddings,
    )


@pytest.fixture(params=["data_dir", "odd_dir", "empty_dir"])
def any_dir(request):
    return request.getfixturevalue(request.param)
