"""Load tokenizer files in the `tokenizers` JSON format and broadcast them to executors."""

import hashlib
import os
from collections.abc import Callable
from dataclasses import dataclass
from pathlib import Path
from typing import Any, TypeVar

from pyspark import Broadcast
from pyspark.sql import SparkSession

# Vocabulary files are typically a few MB. Files over this limit are rejected instead of broadcast.
MAX_FILE_BYTES = 64 * 1024 * 1024

Built = TypeVar("Built")
_build_cache: dict[tuple, Any] = {}


def tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> str:
    """Return the path to `filename` in `tokenizer_dir`, which defaults to `$TOKENIZER_DIR`."""
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise ValueError("name the folder of the tokenizer files, or set TOKENIZER_DIR")
    return os.path.join(tokenizer_dir, filename)


@dataclass(frozen=True)
class TokenizerFile:
    """The broadcast contents of a tokenizer file. The file only needs to exist on the driver."""

    content: Broadcast
    digest: str

    @classmethod
    def read(cls, spark: SparkSession, path: str) -> "TokenizerFile":
        """Read the local file at `path` and broadcast its contents."""
        if os.path.getsize(path) > MAX_FILE_BYTES:
            raise ValueError(f"{path} is too large for a tokenizer file")
        content = Path(path).read_bytes()
        digest = hashlib.sha256(content).hexdigest()
        return cls(spark.sparkContext.broadcast(content.decode()), digest)

    def build(self, factory: Callable[[str], Built]) -> Built:
        """Return `factory(text)`. Workers reuse the latest result and its caches across tasks."""
        key = (self.digest, factory)
        if key not in _build_cache:
            _build_cache.clear()
            _build_cache[key] = factory(self.content.value)
        return _build_cache[key]
