"""DuckDB SQL stating what each archive listing query returns, over tables registered as
views under their own names. The statements are an independent check of the
Spark operators: the same result, computed by another engine."""

from pathlib import Path

_HERE = Path(__file__).parent


def statement(name: str) -> str:
    return (_HERE / f"{name}.sql").read_text()


def names() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql"))
