import pytest

from tablelab.llm.tokens import tokenizer_file

SCHEMA = "doc_id long, text string, source string, n_words string, sequence_id string"


@pytest.fixture(scope="session")
def corpus(spark):
    """Makes a documents table of texts; its extra columns have names that operators use too."""
    def make(texts, sources=None, ids=None):
        ids = ids or range(len(texts))
        rows = [(i, text, (sources or ["a"] * len(texts))[k], "x", None) for k, (i, text) in enumerate(zip(ids, texts))]
        return spark.createDataFrame(rows, SCHEMA).repartition(3)
    return make


@pytest.fixture(scope="session")
def tokenizer():
    return tokenizer_file()


@pytest.fixture(scope="session")
def sample(spark, tiny):
    """Texts of the provided documents, with odd ones added."""
    texts = [row.text for row in spark.read.parquet(f"{tiny}/documents.parquet").select("text").collect()]
    return [*ODD, *texts]


#: Made up for the tests: white space of all kinds, other scripts, special strings, very long words.
ODD = [None, "", "   ", "\n\n", " a", "a  b   c", "tab\there \n\n new\r\nline", "a a a a a a a a a a a a", "aaaa" * 500,
       "x<|endoftext|>y <|endoftext|> z", "日本語 テキスト 🙂🙂 é é", "a\x85b 　 c\x1cd", "it's we'll 12345 $$$ ###",
       "word " * 3000, "Mixed CASE words HERE and THERE", "mixed case words here and there"]
