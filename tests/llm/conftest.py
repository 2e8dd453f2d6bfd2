import pytest
from pyspark.sql.readwriter import DataFrameWriter
from tokenizers import Tokenizer

from tallylake.llm.queries import TOKENIZER_FILE
from tallylake.llm.tokenizing import TokenizerFile, tokenizer_path


@pytest.fixture(scope="session")
def tokenizer() -> TokenizerFile:
    return TokenizerFile(tokenizer_path(TOKENIZER_FILE))


@pytest.fixture(scope="session")
def whole_text_encoding():
    """Return a reference encoder that tokenizes a whole text with the ``tokenizers`` library."""
    reference = Tokenizer.from_file(str(tokenizer_path(TOKENIZER_FILE)))
    reference.encode_special_tokens, reference.post_processor = True, None
    return lambda text: reference.encode(text or "", add_special_tokens=False)


@pytest.fixture
def written_plans(monkeypatch, capsys) -> list[str]:
    """Capture the physical plan of every Parquet write during the test."""
    plans = []
    original_write = DataFrameWriter.parquet

    def explain_and_write(writer: DataFrameWriter, *args) -> None:
        writer._df.explain()
        plans.append(capsys.readouterr().out)
        original_write(writer, *args)

    monkeypatch.setattr(DataFrameWriter, "parquet", explain_and_write)
    return plans
