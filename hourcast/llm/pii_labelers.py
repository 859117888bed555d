"""PII candidate patterns and the labeling functions that vote on each candidate.

A candidate has a ``kind``, its ``match``, and the text just ``before`` it. A vote is 1 for PII,
-1 for not PII, or 0 to abstain. Patterns use possessive quantifiers and match only at the start of
a run, so they take linear time and avoid stack overflows on very long runs of letters or digits.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    forall,
    isnotnull,
    length,
    lit,
    regexp_count,
    regexp_replace,
    reverse,
    split,
    transform,
    when,
)

# Gazetteers: common given names, and words that identify a capitalised phrase as a place or an
# institution.
_GIVEN_NAMES = (
    "Ahmed|Alice|Andrea|Andrew|Anna|Antonio|Barbara|Carlos|Carmen|Charles|Claire|Daniel|David|"
    "Elizabeth|Emily|Emma|Fatima|François|Hans|Isabel|James|Jane|Javier|Jean|Jennifer|Jessica|John|"
    "José|Joseph|Juan|Julia|Jürgen|Karen|Klaus|Laura|Linda|Lucía|Luis|Manuel|Maria|María|Marie|"
    "Mary|Michael|Michel|Mohammed|Monika|Nathalie|Patricia|Paul|Peter|Pierre|Priya|Richard|Robert|"
    "Sarah|Sophie|Stefan|Susan|Thomas|Ursula|William|Wolfgang"
)
_NON_PERSON_WORDS = (
    "Airport|Avenue|Bank|City|College|Company|County|Foundation|Hospital|Institute|License|Museum|"
    "Park|Road|Saint|San|School|Street|University"
)
_STREET_SUFFIXES = (
    "Avenue|Ave|Boulevard|Blvd|Court|Drive|Lane|Place|Road|Rd|Square|Street|St|Way"
)
_MAIL_PROVIDERS = "aol|gmail|gmx|hotmail|icloud|orange|outlook|proton|web|yahoo"
_TITLES = "Dear|Dr|Frau|Hello|Herr|Hi|Madame|Miss|Mme|Monsieur|Mr|Mrs|Ms|Prof|Señor|Señora|Sr|Sra"

# Context words that precede a non-personal number or code, and common placeholder values.
_NEGATIVE_CUES = (
    "build|checksum|commit|digest|invoice|isbn|md5|order|serial|sha[0-9]*|sku|version"
)
_PLACEHOLDER_PATTERN = (
    r"(?i)^(?:no-?reply|info|user)@|^(?:0\.0\.0\.0|127\.0\.0\.1|123-45-6789)$|x{6}|your[_-]"
    r"|^[^0-9a-z]*+([0-9])(?:[^0-9a-z]*+\1)++$|^(\p{L}++) \2$"
)

# Hex strings can only be classified by context, not by format.
_HEX_STRING_PATTERN = r"^\p{XDigit}++$"


@dataclass(frozen=True)
class PiiKind:
    """Detection rules for one kind of PII. All fields but ``valid`` and ``certain`` are regexes.

    ``trace`` prefilters texts, ``pattern`` extracts matches, and those that fail ``valid`` are
    dropped. The rest are always reported if the kind is ``certain``, and otherwise only if the
    classifier accepts them. ``usual`` is the typical format of a true positive, ``listed`` is the
    gazetteer, and ``cues`` are the context words that precede a true positive.
    """

    trace: str
    pattern: str
    usual: str | None
    listed: str | None
    cues: str
    certain: bool = False
    valid: Callable[[Column], Column] = isnotnull


def _digits(match: Column) -> Column:
    return regexp_replace(match, "[^0-9]+", "")


def _is_ip(match: Column) -> Column:
    octets = split(match, r"\.")
    return forall(
        octets, lambda octet: coalesce(octet.try_cast("int") <= 255, lit(False))
    )


def _is_card(match: Column) -> Column:
    def luhn_term(digit: Column, position: Column) -> Column:
        weighted = digit.cast("int") * (1 + position % 2)
        return when(weighted > 9, weighted - 9).otherwise(weighted)

    terms = transform(split(reverse(_digits(match)), ""), luhn_term)
    passes_luhn = aggregate(terms, lit(0), lambda acc, term: acc + term) % 10 == 0
    return when(length(_digits(match)).between(16, 19), passes_luhn).otherwise(False)


def _is_phone(match: Column) -> Column:
    return length(_digits(match)).between(8, 15)


def _has_letter_and_digit(match: Column) -> Column:
    return match.rlike("[A-Za-z]") & match.rlike("[0-9]")


_MAIL_CUES = "contact|correo|courriel|e-?mail|mail|mailto|write to"
_PHONE_CUES = "call|cell|fax|mobile|phone|tel|telefon|teléfono|téléphone"

PII_KINDS = {
    "email": PiiKind(
        trace="@",
        pattern=r"(?:\G|(?<![\w.%+-]))[\w.%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        usual=r"\.[A-Za-z]{2,24}$",
        listed=rf"(?i)^(?:{_GIVEN_NAMES})|@(?:{_MAIL_PROVIDERS})\.",
        cues=_MAIL_CUES,
        certain=True,
    ),
    "ip": PiiKind(
        trace="[0-9]",
        pattern=r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        usual=r"^[1-9][0-9]{1,2}\.",
        listed=None,
        cues="address|client|host|ip|login from",
        certain=True,
        valid=_is_ip,
    ),
    "card": PiiKind(
        trace="[0-9]",
        pattern=r"[0-9](?:[\x20-]?[0-9])++",
        usual=r"^[0-9]{4}(?:[\x20-]?[0-9]{4}){3}",
        listed="^(?:2[2-7]|35|4|5[1-5]|6011|62|65)",
        cues="card|carte|karte|mastercard|tarjeta|visa",
        certain=True,
        valid=_is_card,
    ),
    "phone": PiiKind(
        trace="[0-9]",
        pattern=r"\+[0-9][\x20().0-9-]+[0-9]",
        usual=r"^\+[1-9]",
        listed=r"^\+(?:1|7|33|34|39|44|49|52|55|61|81|86|91)",
        cues=_PHONE_CUES,
        certain=True,
        valid=_is_phone,
    ),
    "local_phone": PiiKind(
        trace="[0-9]",
        pattern=r"(?<![0-9])(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9])",
        usual=r"^\(?[2-9][0-9]{2}[^0-9]+[2-9]",
        listed=None,
        cues=_PHONE_CUES,
    ),
    "spelled_email": PiiKind(
        trace=r"[\[(]at[\])]",
        pattern=r"(?<![\w.+-])[\w.+-]++ ?[\[(]at[\])] ?"
        r"[\w-]++(?:(?:\.| ?[\[(]dot[\])] ?)[\w-]++)++",
        usual=r"\W[A-Za-z]{2,24}$",
        listed=rf"(?i)^(?:{_GIVEN_NAMES})|\b(?:{_MAIL_PROVIDERS})\b",
        cues=_MAIL_CUES,
    ),
    "national_id": PiiKind(
        trace="[0-9]",
        pattern="(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
        usual="^(?!000|666|9)...-(?!00)..-(?!0000)",
        listed=None,
        cues="social security|ssn|taxpayer",
    ),
    "secret": PiiKind(
        trace="[0-9]",
        pattern=r"(?<![\w-])[\w-]{20,}+",
        usual="(?:[0-9][A-Za-z]{1,8}+[0-9].{0,16}){2}|[A-Z0-9]{16}",
        listed="^(?:AIza|AKIA|gh[opsu]_|glpat-|sk[_-]|xox[bp]-)",
        cues="(?:api)?key|auth|bearer|credentials?|passw(?:or)?d|secret|token",
        valid=_has_letter_and_digit,
    ),
    "street_address": PiiKind(
        trace="[0-9]",
        pattern=rf"(?<![0-9])[0-9]{{1,5}} (?:\p{{Lu}}\p{{Ll}}++ ){{1,3}}(?:{_STREET_SUFFIXES})\b",
        usual="^[1-9]",
        listed=" (?:Avenue|Boulevard|Lane|Road|Street)$",
        cues="address|home|lives?|resides?|ship to",
    ),
    "person": PiiKind(
        trace=r" \p{Lu}",
        pattern=rf"(?=\p{{Lu}})(?<!\p{{L}})(?!(?:{_TITLES}) )"
        r".\p{Ll}++(?: \p{Lu}\p{Ll}++){1,3}",
        usual=None,
        listed=f"(?:^| )(?:{_GIVEN_NAMES}) ",
        cues=f"{_TITLES}|name|named|patient|regards|signed|sincerely",
    ),
}

CONTEXT_LABELERS = ("cue", "counter_cue")


def per_kind(build_expr: Callable[[PiiKind], Column | None]) -> Column:
    """Evaluate ``build_expr`` for the candidate's kind; null for kinds without an expression."""
    cases = ((name, build_expr(kind)) for name, kind in PII_KINDS.items())
    return coalesce(*(when(col("kind") == name, case) for name, case in cases))


def is_always_reported() -> Column:
    """Return whether the candidate's kind is reported regardless of the classifier."""
    return col("kind").isin([name for name, kind in PII_KINDS.items() if kind.certain])


def vote_columns() -> dict[str, Column]:
    """Return a vote column per labeler: three regex, two gazetteer and two context labelers."""
    match = col("match")

    def is_preceded_by(cues: str) -> Column:
        at_most_two_words = r"(?:\P{L}++\p{L}++){0,2}\P{L}++$"
        return col("before").rlike(rf"(?iu)(?<!\p{{L}})(?:{cues}){at_most_two_words}")

    def vote(condition: Column, if_true: int, if_false: int = 0) -> Column:
        return coalesce(if_false + condition.cast("int") * (if_true - if_false), lit(0))

    is_institution = (col("kind") == "person") & match.rlike(
        rf"\b(?:{_NON_PERSON_WORDS})\b"
    )
    has_usual_format = per_kind(lambda kind: kind.usual and match.rlike(kind.usual))
    in_gazetteer = per_kind(lambda kind: kind.listed and match.rlike(kind.listed))
    return {
        "strict_pattern": vote(is_always_reported(), 1),
        "usual_form": vote(
            when(~match.rlike(_HEX_STRING_PATTERN), has_usual_format), 1, -1
        ),
        "stand_in": vote(match.rlike(_PLACEHOLDER_PATTERN), -1),
        "listed": vote(in_gazetteer & ~is_institution, 1),
        "institution": vote(is_institution, -1),
        "cue": vote(per_kind(lambda kind: is_preceded_by(kind.cues)), 1),
        "counter_cue": vote(is_preceded_by(_NEGATIVE_CUES), -1),
    }


def feature_columns() -> dict[str, Column]:
    """Return the binary (0/1) features that the classifier uses in addition to the votes."""
    match, before = col("match"), col("before")
    features = {f"is_{name}": col("kind") == name for name in PII_KINDS} | {
        "long": length(match) >= 32,
        "many_parts": regexp_count(match, lit("[ _-]")) >= 2,
        "quoted": before.rlike("[\"'`]$"),
        "after_label": before.rlike(r"[:=][\s\"']*$"),
    }
    return {name: feature.cast("int") for name, feature in features.items()}
