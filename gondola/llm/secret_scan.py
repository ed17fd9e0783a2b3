"""Finding and redacting credentials through a trigram inverted index, with built-in functions only.

Each rule's pattern yields a Boolean query over trigrams. Posting lists are bitmaps over blocks of 64
document ids, so answering a query is bitwise arithmetic and a common trigram is never a hot key. A pattern
then runs only on the documents that its query leaves; a rule without mandatory trigrams runs on all.

A single scan indexes just the trigrams that its rules ask for. A corpus that is scanned again whenever a rule
is added can keep an index of all its trigrams instead.
"""

from codecs import BOM_UTF32_BE
from collections.abc import Collection, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_join,
    bit_or,
    call_function,
    coalesce,
    col,
    collect_list,
    concat,
    decode,
    encode,
    exists,
    explode_outer,
    flatten,
    get,
    length,
    lit,
    log2,
    lower,
    map_from_entries,
    pmod,
    regexp_extract_all,
    sequence,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from gondola.functions.binding import let
from gondola.llm.frames import merge_spans, pack_row, slices_outside_spans, unpack_row
from gondola.llm.trigram_query import (
    MATCH_ALL,
    AllOf,
    Query,
    build_trigram_query,
    trigrams_in,
)
from gondola.workspace import broadcast_if_small

_BLOCK_BITS = 6
# Stretches of ASCII that overlap by two characters, so that a long text's trigrams are never held all at once.
_ASCII_CHUNK_PATTERN = r"(?=(\p{ASCII}{3,4098}))\p{ASCII}{1,4096}"
_TRIGRAM_PATTERN = "(?s)(?=(...))"
_UTF32_BYTES = 4
_RANKED_SPANS_TYPE = "array<struct<start: int, rank: int, end: int, kind: string>>"


@dataclass(frozen=True)
class Rule:
    """One kind of secret.

    ``pattern`` is a Java regular expression that cannot match the empty text. The secret is the capturing
    ``group`` that ends the match, or with 0 the whole match. A match whose secret has fewer than
    ``min_length`` characters is dropped, and no other match of the rule starts inside it. The span is
    that of the secret, or with ``whole_match`` that of the match, which takes in the name before the secret.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1
    whole_match: bool = False


BASE_RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=6,
    ),
    Rule("access", "AKIA[A-Z0-9]{16,}"),
    Rule("hex", "[0-9a-f]{24,}"),
)

# A private key reaches to its END line, however the text between is escaped or quoted. Without that line it takes
# its headers and all base64 up to the first word of prose. Nothing is tried twice, so the time is linear.
_KEY_LABEL = "[A-Z0-9 ]{0,40}PRIVATE KEY(?: BLOCK)?-----"
_UP_TO_KEY_END = rf"(?:[^-]++|-(?!----))*+-----END {_KEY_LABEL}"
_KEY_LINE_BREAK = r"""(?:[\s"',>#*]|<br ?/?>|\\++[nrt]?)*+"""
_KEY_HEADER = r"(?:Proc-Type|DEK-Info): ?[\w,-]++|(?:Version|Comment):[^\r\n\\]*+"
_KEY_LINE = r"(?![A-Z]?[a-z]{0,19}(?:[ ,;:!?]|\.(?!\.)))[A-Za-z0-9+/=]++"
_TRUNCATED_KEY = f"(?:{_KEY_LINE_BREAK}(?:{_KEY_HEADER}|{_KEY_LINE}))*+"

# Published formats of keys and tokens.
FORMAT_RULES = (
    Rule(
        "private_key", f"-----BEGIN {_KEY_LABEL}(?:{_UP_TO_KEY_END}|{_TRUNCATED_KEY})"
    ),
    Rule("github_token", r"gh[opsru]_[A-Za-z0-9]{36,}"),
    Rule("jwt", r"(?<![\w-])eyJ[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]*"),
    Rule("url_password", r"://[^\s/:@]+:([^\s/@]+)(?=@)", group=1, min_length=3),
)

DEFAULT_RULES = BASE_RULES + FORMAT_RULES


def _index_position() -> dict[str, Column]:
    """A document's block and bit. Rows that share an id, or have none, share a bit, which only adds candidates."""
    doc_id = coalesce(col("doc_id").cast("bigint"), lit(0))
    bit = call_function(
        "shiftleft",
        lit(1).cast("bigint"),
        pmod(doc_id, lit(2**_BLOCK_BITS)).cast("int"),
    )
    return {"block": shiftright(doc_id, _BLOCK_BITS), "bit": bit}


def _postings(occurrences: DataFrame) -> DataFrame:
    return occurrences.groupBy("trigram", "block").agg(bit_or("bit").alias("members"))


def build_trigram_postings(docs: DataFrame, trigrams: Collection[str]) -> DataFrame:
    """The inverted index (trigram, block, members) of the lower-cased texts, for the given trigrams.

    Bit i of ``members`` is set if the document with the id 64 × block + i holds the trigram.
    """
    vocabulary = lit(sorted(trigrams)).cast("array<string>")
    held = let(
        lower("text"),
        lambda text: F.filter(vocabulary, lambda trigram: text.contains(trigram)),
    )
    placed = docs.select("doc_id", "text").withColumns(_index_position())
    return _postings(
        placed.select("block", "bit", explode_outer(held).alias("trigram")).dropna()
    )


def build_trigram_index(docs: DataFrame) -> DataFrame:
    """The ``trigram_postings`` of every ASCII trigram, which serve any rules. Null and short texts have none.

    Each task's rows are sorted, so that a scan of the stored index skips the trigrams that it does not need.
    The indexes of several batches of documents may simply be stacked.
    """
    stretches = explode_outer(
        regexp_extract_all(lower("text"), lit(_ASCII_CHUNK_PATTERN))
    ).alias("stretch")
    trigrams = explode_outer(
        regexp_extract_all("stretch", lit(_TRIGRAM_PATTERN))
    ).alias("trigram")
    placed = docs.select("doc_id", stretches).withColumns(_index_position())
    return _postings(
        placed.select("block", "bit", trigrams).dropna()
    ).sortWithinPartitions("trigram", "block")


def _matching_docs_bitmap(query: Query, postings: Column) -> Column:
    nobody = lit(0).cast("bigint")
    everybody = lit(-1).cast("bigint")
    if isinstance(query, str):
        return coalesce(postings[query], nobody)
    terms = [_matching_docs_bitmap(term, postings) for term in query.terms]
    if isinstance(query, AllOf):
        return reduce(lambda left, right: left.bitwiseAND(right), terms, everybody)
    return reduce(lambda left, right: left.bitwiseOR(right), terms, nobody)


def find_candidate_blocks(postings: DataFrame, queries: Sequence[Query]) -> DataFrame:
    """(block, candidates): per query, the bitmap of the block's documents that meet it. Empty blocks are left out."""
    blocks = postings.groupBy("block").agg(
        map_from_entries(collect_list(struct("trigram", "members"))).alias("postings")
    )
    bitmaps = array(
        *[_matching_docs_bitmap(query, col("postings")) for query in queries]
    ).cast("array<bigint>")
    return blocks.select("block", bitmaps.alias("candidates")).filter(
        exists("candidates", lambda bits: bits != 0)
    )


def _prefix_sums(numbers: Column) -> Column:
    """Running sums of a non-empty array, in log n passes; appending sum by sum would be quadratic."""

    def double_reach(sums: Column, level: Column) -> Column:
        reach = call_function("shiftleft", lit(1), level)
        return transform(
            sums, lambda own, place: own + coalesce(get(sums, place - reach), lit(0))
        )

    def levels(values: Column) -> Column:
        return sequence(lit(0), log2(size(values)).cast("int"))

    return let(numbers, lambda values: aggregate(levels(values), values, double_reach))


def _find_rule_spans(text: Column, rule: Rule, rank: int) -> Column:
    """The rule's spans, or null if it has no match. A match ends where the gaps and matches so far add up to."""
    pattern = lit(rule.pattern)

    def covered_text(match: Column, secret: Column) -> Column:
        return when(
            length(secret) >= rule.min_length, match if rule.whole_match else secret
        )

    def span(end: Column, covered: Column) -> Column:
        return struct(end - length(covered), lit(rank), end, lit(rule.kind))

    def locate(matches: Column) -> Column:
        gaps = F.slice(split(text, pattern), 1, size(matches))
        ends = _prefix_sums(
            zip_with(gaps, matches, lambda gap, match: length(gap) + length(match))
        )
        secrets = (
            regexp_extract_all(text, pattern, rule.group) if rule.group else matches
        )
        spans = zip_with(ends, zip_with(matches, secrets, covered_text), span).cast(
            _RANKED_SPANS_TYPE
        )
        return when(
            size(matches) > 0, F.filter(spans, lambda one: one["start"].isNotNull())
        )

    return let(regexp_extract_all(text, pattern, 0), locate)


def find_secrets(
    docs: DataFrame,
    rules: Sequence[Rule] = DEFAULT_RULES,
    index: DataFrame | None = None,
) -> DataFrame:
    """Add ``secrets`` to documents (doc_id, text): an array of (kind, start, end), by start and then by rule.

    Positions count code points from 0, the end excluded. One rule's matches are leftmost and do not overlap;
    those of different rules may. A null or empty text has no secrets, and a text of any length is read whole.
    Every row is judged by its own text, also if its id is null or repeated, and no rows give no rows. Other
    columns are kept; one named ``secrets`` is replaced.

    A stored ``trigram_index`` saves one pass over the texts. It must cover every row with its present id and
    text: secrets in a text that it has not seen are missed.
    """
    return unpack_row(_scan_documents(docs, rules, index), "secrets")


def _scan_documents(
    docs: DataFrame, rules: Sequence[Rule], index: DataFrame | None
) -> DataFrame:
    queries = [build_trigram_query(rule.pattern) for rule in rules]
    indexed = [query for query in queries if query != MATCH_ALL]
    trigrams = sorted(trigrams_in(AllOf(tuple(indexed))))
    if index is None:
        postings = build_trigram_postings(docs, trigrams)
    else:
        postings = _postings(
            index.filter(col("trigram").isin(trigrams)).withColumnRenamed(
                "members", "bit"
            )
        )
    candidates = broadcast_if_small(find_candidate_blocks(postings, indexed))

    def is_candidate(query: Query) -> Column:
        if query == MATCH_ALL:
            return lit(True)
        return col("candidates")[indexed.index(query)].bitwiseAND(col("bit")) != 0

    by_rule = [
        when(is_candidate(query), _find_rule_spans(col("row.text"), rule, rank))
        for rank, (rule, query) in enumerate(zip(rules, queries, strict=True))
    ]
    ordered = sort_array(
        flatten(array_compact(array(*by_rule).cast(f"array<{_RANKED_SPANS_TYPE}>")))
    )
    secrets = transform(
        ordered,
        lambda one: struct(
            *[one[name].alias(name) for name in ("kind", "start", "end")]
        ),
    )
    return (
        pack_row(docs, **_index_position())
        .join(candidates, "block", "left")
        .select("row", secrets.alias("secrets"))
    )


def _text_outside_spans(text: Column, runs: Column) -> Column:
    """``pieces_outside`` in linear time. They are cut from UTF-32, as each cut in UTF-8 would count from the start."""

    def in_bytes(run: Column) -> Column:
        return struct(
            *[(run[edge] * _UTF32_BYTES).alias(edge) for edge in ("start", "end")]
        )

    pieces = slices_outside_spans(encode(text, "UTF-32"), transform(runs, in_bytes))
    # Decoding swallows a leading byte order mark, which must not be one that the text holds.
    return transform(
        pieces, lambda piece: decode(concat(lit(BOM_UTF32_BE), piece), "UTF-32")
    )


def redact_secrets(
    docs: DataFrame,
    rules: Sequence[Rule] = DEFAULT_RULES,
    marker: str = "[SECRET]",
    index: DataFrame | None = None,
) -> DataFrame:
    """The documents with one ``marker`` in place of every run of characters that ``find_secrets`` reports.

    Rows and columns stay as they are, and so does a text without secrets, a null one included. By the default
    rules a private key goes whole, also if it is escaped as in JSON, encrypted, or cut off before its END line.
    """
    scanned = _scan_documents(docs, rules, index).withColumn(
        "runs", merge_spans(col("secrets"))
    )
    text = col("row.text")
    redacted = when(
        size("runs") > 0, array_join(_text_outside_spans(text, col("runs")), marker)
    ).otherwise(text)
    return unpack_row(
        scanned.select(col("row").withField("text", redacted).alias("row"))
    )
