from pathlib import Path

import pyarrow.parquet as pq
import pytest


@pytest.fixture(scope="session")
def sample_texts(sample_dir: Path) -> dict[int, str]:
    table = pq.read_table(sample_dir / "documents.parquet")
    return dict(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


@pytest.fixture(scope="session")
def odd_texts() -> list[str | None]:
    """Return synthetic texts covering edge cases in splitting, case folding and counting."""
    return [
        None,
        "",
        " ",
        "\n\n \t\x0b\x0c\r",
        "one",
        "Two words",
        "ÉCOLE École école ΟΔΟΣ İstanbul",
        "same line\nsame line\n\n\nsame line\r\n same line",
        "it's  they're   WE'LL '' 's\n \n x  ",
        "no\xa0break \xa0 wide\u3000 gap\u2028 end\x85 \x1c \x00\x01 e\u0301 \u0301",
        "emoji 😀😀 漢字かな ١٢٣ 12345678901234567890",
        "<|endoftext|> a<|startoftext|>b #*$%&|<> ... ,,, a.b,c",
        "aaaaaaa          ------------- ababababab a a a a a a",
    ]
