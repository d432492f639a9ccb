"""Compression-based language identification.

Each language is modelled by a Zstandard raw-content dictionary built from sample text snippets.
The predicted language is the one whose dictionary gives the smallest compressed size. The
prediction is rejected if the margin over the runner-up is too small.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Mapping

import zstandard
from pyspark.sql import DataFrame

from loanloom.functions.sql import quote
from loanloom.llm.documents import TEXT, sample_texts
from loanloom.llm.tasks import add_text_analysis, cache_per_worker
from loanloom.sizing import collect_bounded
from loanloom.storage import materialize, scratch_space

UNDETERMINED = "und"
SNIPPET_CHARS = 256
# Total across all languages. Caps the broadcast size and allows 500 default-size dictionaries.
MAX_SNIPPETS = 256_000

# Compress in independent blocks, or matches within a long text would outweigh dictionary matches.
_BLOCK_BYTES = 4096
# The lowest level whose dictionary search is thorough enough to distinguish word stems.
_COMPRESSION_LEVEL = 5
# Zstandard skips match finding in a block's last bytes, which make up most of a short text.
_PADDING = bytes(32)
_ASCII_CLEANUP_TABLE = bytes(
    code if code > 127 or chr(code).isalpha() else 32 for code in range(256)
)
_PREDICTION_SCHEMA = "lang_pred string, score double, rejected boolean"


def train_dictionaries(
    docs: DataFrame,
    label_col: str = "lang",
    sample_size: int = 1_000,
    snippets: int = 512,
) -> dict[str, bytes]:
    """Build a compression dictionary for each value of ``label_col``, independent of row order.

    Each dictionary contains up to ``snippets`` snippets, sampled from any position in up to
    ``sample_size`` distinct texts of that language. Rows with no label or no letters are ignored.
    """
    labelled_df = docs.selectExpr(f"string({quote(label_col)}) AS lang", TEXT).filter(
        "lang IS NOT NULL"
    )
    snippets_sql = f"explode(regexp_extract_all({TEXT}, '(?s).{{1,{SNIPPET_CHARS}}}', 0)) AS {TEXT}"
    with scratch_space(docs.sparkSession):
        snippets_df = sample_texts(labelled_df, "lang", sample_size).selectExpr(
            "lang", snippets_sql
        )
        valid_df = materialize(snippets_df.filter(snippets_df[TEXT].rlike(r"\p{L}")))
        sampled_rows = collect_bounded(
            sample_texts(valid_df, "lang", snippets), "snippets", MAX_SNIPPETS
        )
    by_language = defaultdict(list)
    for language, snippet in sorted(sampled_rows):
        by_language[language].append(_normalize_text(snippet))
    return {language: b"".join(parts) for language, parts in by_language.items()}


def identify_languages(
    docs: DataFrame, dictionaries: Mapping[str, bytes], min_margin: float = 0.01
) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``rejected`` based only on the full text, without a shuffle.

    The score is the margin: the relative reduction in compressed size from the runner-up to the
    best language. Predictions below ``min_margin`` are rejected but still report the best language,
    with ties broken alphabetically. A single language is compared with a no-dictionary baseline.
    If a text is null or has no letters, or there are no dictionaries, the result is 'und' with
    score 0 and is rejected.
    """
    load_classifier = cache_per_worker(
        docs.sparkSession,
        lambda lang_dicts: _build_classifier(lang_dicts, min_margin),
        dict(dictionaries),
    )
    return add_text_analysis(docs, load_classifier, _PREDICTION_SCHEMA)


def _build_classifier(
    dictionaries: Mapping[str, bytes], min_margin: float
) -> Callable[[str], tuple]:
    size_fns = {
        language: _build_compressed_size_fn(content)
        for language, content in dictionaries.items()
    }
    baseline_size_fn = _build_compressed_size_fn(b"")

    def classify(text: str) -> tuple[str, float, bool]:
        if not size_fns or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0, True
        content = _normalize_text(text)
        (best_size, language), *others = sorted(
            (size_fn(content), name) for name, size_fn in size_fns.items()
        )
        margin = max(
            0.0, 1 - best_size / (others[0][0] if others else baseline_size_fn(content))
        )
        return language, margin, margin < min_margin

    return classify


def _build_compressed_size_fn(dictionary: bytes) -> Callable[[bytes], int]:
    """Return a function that computes the compressed size of its input using ``dictionary``."""
    params = zstandard.ZstdCompressionParameters.from_level(
        _COMPRESSION_LEVEL,
        source_size=_BLOCK_BYTES,
        dict_size=len(dictionary),
        min_match=4,
        format=zstandard.FORMAT_ZSTD1_MAGICLESS,
        write_content_size=False,
    )
    zstd_dict = zstandard.ZstdCompressionDict(
        dictionary, zstandard.DICT_TYPE_RAWCONTENT
    )
    zstd_dict.precompute_compress(compression_params=params)
    compress = zstandard.ZstdCompressor(
        dict_data=zstd_dict, compression_params=params
    ).compress

    def get_compressed_size(content: bytes) -> int:
        blocks = (
            content[i : i + _BLOCK_BYTES] for i in range(0, len(content), _BLOCK_BYTES)
        )
        return sum(len(compress(block + _PADDING)) for block in blocks)

    return get_compressed_size


def _normalize_text(text: str) -> bytes:
    """Lowercase and deduplicate words, since repeats compress equally well in every language."""
    words = text.lower().encode().translate(_ASCII_CLEANUP_TABLE).split()
    return b" %b " % b" ".join(dict.fromkeys(words))
