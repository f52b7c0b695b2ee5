"""Secrets in texts, found by linking the parts of a credential.

A credential is a secret together with who uses it (an identifier) or where (an endpoint). Strong
parts are reported on sight. Weak ones, such as a user name, a short password or a host, are common
in harmless text, and are reported only where a complementary part lies nearby in the same scope.
Only built-in expressions are used, and only places, never values, leave the scan.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlemill.functions.columns import all_of, any_of, let, with_columns_no_pushdown
from candlemill.llm.corpus import document_key, wrap_with_key, unwrap, text_or_empty
from candlemill.llm.spans import find_match_spans, prefix_scan
from candlemill.session import write_scratch

IDENTIFIER = "identifier"
SECRET = "secret"
ENDPOINT = "endpoint"

# A scope ends at a blank line, a section header like [name], or a line of dashes.
_SCOPE_DELIMITER = r"\n[ \t\r]*+(?:\n|\[[^\]\n]++\][ \t\r]*+(?=\n)|---)"
_ASSIGNMENT = r"""["']? *+[:=] *+["']?"""
_VALUE = "[A-Za-z0-9+/_.=-]"
_HOST = "[A-Za-z0-9.-]++(?::[0-9]++)?+"
_SECRET_NAMES = "password|passwd|secret|token|api_?key"
_OTHER_SECRET_NAMES = "pwd|passphrase|(?:secret|secret_access|private|account)_?key"
_MIN_STRONG_VALUE_CHARS = 12


def _assigned_value_length(match: Column) -> Column:
    return F.length(F.regexp_extract(match, f"{_ASSIGNMENT}(.*)", 1))


def _looks_random(value: Column) -> Column:
    return all_of(value.rlike(kind) for kind in ("[a-z]", "[A-Z]", "[0-9]"))


@dataclass(frozen=True)
class CredentialPattern:
    """One form in which a part of a credential appears.

    Attributes:
        kind: Its name.
        role: What it is to a credential.
        pattern: Proposes spans.
        signs: One of these is in every text that matches; empty if nothing is.
        confirm: Says whether a proposed value counts.
        lead: What has to stand before a span without being part of it.
        vouches: Whether it can make a weak part count.
    """

    kind: str
    role: str
    pattern: str
    signs: tuple[str, ...] = (":", "=")
    confirm: Callable[[Column], Column] = lambda value: F.lit(True)
    lead: str = ""
    vouches: bool = True


STRONG_PATTERNS = (
    CredentialPattern(
        "assign",
        SECRET,
        f"(?i)(?:{_SECRET_NAMES}){_ASSIGNMENT}{_VALUE}++",
        confirm=lambda match: _assigned_value_length(match) >= _MIN_STRONG_VALUE_CHARS,
    ),
    CredentialPattern("access", IDENTIFIER, "AKIA[A-Z0-9]{14,}", ("AKIA",)),
    # Checksums and commit ids look just the same.
    CredentialPattern("hex", SECRET, "[0-9a-f]{16,}", (), vouches=False),
)
WEAK_PATTERNS = (
    CredentialPattern(
        "user",
        IDENTIFIER,
        "(?i)(?:user(?:_?name|_?id)?|login|account(?:_?name)?|(?:client|app|key)_?id)"
        f"{_ASSIGNMENT}[A-Za-z0-9_.@+-]{{2,}}",
    ),
    CredentialPattern("session_access", IDENTIFIER, r"\bASIA[A-Z0-9]{16}\b", ("ASIA",)),
    CredentialPattern(
        "url_user", IDENTIFIER, r"(?<=://)[^\s:/@]++(?=:[^\s/]+@)", ("://",)
    ),
    CredentialPattern(
        "password",
        SECRET,
        f"(?i)(?:{_SECRET_NAMES}){_ASSIGNMENT}{_VALUE}{{4,{_MIN_STRONG_VALUE_CHARS - 1}}}+(?!{_VALUE})"
        f"|(?:{_OTHER_SECRET_NAMES}){_ASSIGNMENT}{_VALUE}{{4,}}",
    ),
    CredentialPattern(
        "url_password", SECRET, r"[^\s/]+(?=@)", ("://",), lead=r"://[^\s:/@]*+:"
    ),
    CredentialPattern(
        "blob",
        SECRET,
        "(?<![A-Za-z0-9+/.])[A-Za-z0-9+/]{32,}+={0,2}",
        (),
        _looks_random,
    ),
    CredentialPattern(
        "host",
        ENDPOINT,
        f"(?i)(?:host(?:name)?|server|endpoint){_ASSIGNMENT}{_HOST}(?!://)",
    ),
    CredentialPattern("url_host", ENDPOINT, _HOST, ("://",), lead=r"://(?:[^\s/]*@)?+"),
)


def with_secrets(docs: DataFrame, reach: int = 256) -> DataFrame:
    """Add ``secrets``: the (``start``, ``end``, ``kind``, ``role``, ``partners``) spans of a text.

    ``partners`` are the starts of the complementary parts at most ``reach`` characters away in the
    same scope. Spans are sorted by start, then as the parts are listed. A null or empty text has
    none, and texts and parts may be of any length. Repeated rows are scanned alike and all
    returned; rows that share an id do not mix. A given ``secrets`` is replaced. No rows give none.
    """
    parts = write_scratch(_extract_candidates(docs), "credential-parts")
    span = F.struct("start", "order", "end", "kind", "role", "partners")
    reported = (
        parts.where(F.col("order") < len(STRONG_PATTERNS))
        .unionByName(_link_candidates(parts, reach), allowMissingColumns=True)
        .repartition("key")
        .groupBy(*parts.columns)
        .agg(F.sort_array(F.collect_set("partner")).alias("partners"))
        .groupBy("key")
        .agg(F.sort_array(F.collect_list(span)).alias("spans"))
    )
    joined = wrap_with_key(docs).join(
        write_scratch(reported, "credentials"), "key", "left"
    )
    spans = F.transform("spans", lambda one: one.dropFields("order"))
    return unwrap(joined, secrets=F.coalesce(spans, F.array()))


def _extract_candidates(docs: DataFrame) -> DataFrame:
    """A row for each candidate of each distinct document, with the number of its ``scope``."""
    text = text_or_empty()

    def with_scopes(marks: Column) -> Column:
        scopes = prefix_scan(
            F.transform(marks, lambda mark: (mark["order"] < 0).cast("int"))
        )
        scoped = F.zip_with(
            marks, scopes, lambda mark, scope: mark.withField("scope", scope)
        )
        return F.filter(scoped, lambda mark: mark["order"] >= 0)

    def placed(found: Column) -> Column:
        breaks = _find_matches(
            text, -1, CredentialPattern("break", "", _SCOPE_DELIMITER, ())
        )
        return F.when(
            F.size(found) > 0, let(F.sort_array(F.concat(found, breaks)), with_scopes)
        )

    candidates = F.concat(
        *(
            _find_matches(text, *each)
            for each in enumerate((*STRONG_PATTERNS, *WEAK_PATTERNS))
        )
    )
    scanned = with_columns_no_pushdown(
        docs.select(document_key(), "text"), parts=let(candidates, placed)
    )
    distinct = scanned.where("parts IS NOT NULL").drop("text").dropDuplicates(["key"])
    return distinct.select("key", F.inline("parts"))


def _find_matches(text: Column, order: int, part: CredentialPattern) -> Column:
    is_possible = any_of(map(text.contains, part.signs)) if part.signs else None
    proposed = find_match_spans(text, part.lead + part.pattern, is_possible)

    def start(match: Column) -> Column:
        lead = (
            F.length(F.regexp_extract(match["value"], part.lead, 0)) if part.lead else 0
        )
        return match["start"] + lead

    return F.transform(
        F.filter(proposed, lambda match: part.confirm(match["value"])),
        lambda match: F.struct(
            start(match).alias("start"),
            F.lit(order).alias("order"),
            match["end"].alias("end"),
            F.lit(part.kind).alias("kind"),
            F.lit(part.role).alias("role"),
        ),
    )


def _link_candidates(parts: DataFrame, reach: int) -> DataFrame:
    """Both ends of every link between a secret and another part, each with its ``partner``.

    The interval join goes by bins as wide as the reach. Few parts fit into a bin, so a text full
    of credentials costs in proportion to its length.
    """

    def binned(some: DataFrame, name: str, margin: int) -> DataFrame:
        bins = f"sequence((start - {margin}) DIV {reach}, (end + {margin}) DIV {reach})"
        return some.selectExpr(
            "key", "scope", f"struct(*) AS {name}", f"explode({bins}) AS bin"
        )

    is_secret = F.col("role") == SECRET
    vouches = F.col("one.kind").isin(
        [part.kind for part in (*STRONG_PATTERNS, *WEAK_PATTERNS) if part.vouches]
    )
    return (
        binned(parts.where(is_secret), "one", reach)
        .join(binned(parts.where(~is_secret), "other", 0), ["key", "scope", "bin"])
        .where(
            f"greatest(one.start - other.end, other.start - one.end) BETWEEN 0 AND {reach}"
        )
        .where(vouches | (F.col("other.order") < len(STRONG_PATTERNS)))
        .selectExpr("stack(2, one, other.start, other, one.start) AS (part, partner)")
        .select("part.*", "partner")
    )
