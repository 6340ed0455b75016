"""Regex patterns that detect PII and generate candidate spans, plus feature extraction for the candidates.

Quantifiers are possessive and most patterns only start matching at a token boundary. This keeps matching
linear in time with constant stack depth, even for a token of a million characters.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    concat,
    conv,
    isnotnull,
    isnull,
    lit,
    regexp_count,
    regexp_replace,
    replace,
    reverse,
    split,
    transform,
    when,
)

from transferlens.llm.expressions import any_of, let, find_regex_matches, record

CONTEXT_CHARS = 32


def passes_luhn(value: Column) -> Column:
    """Return whether ``value`` has 12 to 19 digits and a valid Luhn check digit."""

    def luhn_term(digit: Column, index: Column) -> Column:
        weighted = digit.cast("int") * (1 + index % 2)
        return when(weighted > 9, weighted - 9).otherwise(weighted)

    def has_valid_checksum(digits: Column) -> Column:
        total = aggregate(
            transform(split(reverse(digits), ""), luhn_term),
            lit(0),
            lambda acc, x: acc + x,
        )
        return when(F.length(digits).between(12, 19), total % 10 == 0).otherwise(False)

    return let(_extract_digits(value), has_valid_checksum)


def iban_remainder(value: Column) -> Column:
    """Compute the mod-97 checksum of ``value``, which is 1 for a valid IBAN."""

    def update_remainder(acc: Column, char: Column) -> Column:
        return (
            acc * when(char <= "9", 10).otherwise(100) + conv(char, 36, 10).cast("int")
        ) % 97

    rotated = regexp_replace(replace(value, lit(" ")), "^(.{4})(.*)", "$2$1")
    return aggregate(split(rotated, ""), lit(0), update_remainder)


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]+", "")


@dataclass(frozen=True)
class DetectionRule:
    """A deterministic rule: every match of ``pattern`` that passes ``check`` is treated as PII.

    ``needs`` is a prefilter: texts that contain none of its characters are skipped.
    """

    kind: str
    needs: str
    pattern: str
    check: Callable[[Column], Column] = isnotnull


@dataclass(frozen=True)
class CandidateGenerator:
    """A high-recall ``pattern`` whose matches are classified by the model.

    Features include whether the match passes ``check``, has the ``typical`` format, and is preceded by
    one of the ``cues``. ``needs`` is a prefilter: texts that contain none of its strings are skipped.
    """

    kind: str
    needs: Sequence[str]
    pattern: str
    typical: str
    cues: str
    check: Callable[[Column], Column] = isnull


DIGITS = "0123456789"

# Every text contains the empty string, so this prefilter always passes.
NO_PREFILTER = ("",)

RULES = (
    DetectionRule(
        "email",
        "@",
        r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    ),
    DetectionRule(
        "ip",
        DIGITS,
        r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
        lambda value: value.rlike(
            r"^(?:0*+(?:1?[0-9]{0,2}|2[0-4][0-9]|25[0-5])(?:\.|$)){4}"
        ),
    ),
    DetectionRule("card", DIGITS, r"[0-9](?:[\x20-]?[0-9])++", passes_luhn),
    DetectionRule(
        "phone",
        "+",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: F.length(_extract_digits(value)).between(9, 15),
    ),
)

# Context keywords that indicate a credential, and prefixes of well-known access token formats.
SECRET_CUES = "token|secret|key|pass(?:word|wd|phrase|wort)?|passe|contraseña|pwd|credentials?|auth(?:orization)?|bearer"
SECRET_PREFIXES = (
    r"(?:AKIA|ASIA|AIza|gh[opsu]_|github_pat_|xox[abps]-|[sr]k[-_]|eyJ).{12,}"
)

# Context keywords that indicate a number or code is not PII.
NON_PII_CUES = (
    "order|invoice|ticket|tracking|serial|sku|isbn|ref|reference|commit|revision|checksum|digest|hash|sha|md|etag|"
    "uuid|version|build|total|price|amount|timestamp|date|time|install|path|file|url"
)

# Honorifics and phrases that precede a person's name, and words that indicate a match is not a person's name.
PERSON_TITLES = tuple(
    "Mr Mrs Ms Miss Dr Prof Herr Herrn Frau Madame Monsieur Mme Señor Señora".split()
)
NAME_CUES = (
    "Dear",
    "Name:",
    "name:",
    "name is",
    "Name ist",
    "m'appelle",
    "me llamo",
    "Me llamo",
)
NON_PERSON_WORDS = "Inc|Ltd|GmbH|Corp|Company|Team|Customer|Sir|Madam|Reader|User|Friends?|All|Colleagues?|Server|Project"

# Street types by position: after the street name, as a suffix of it, and before it.
TRAILING_STREET_TYPES = "Street|St|Avenue|Ave|Road|Rd|Boulevard|Blvd|Lane|Drive|Court|Place|Square|Terrace|Way"
STREET_SUFFIXES = "straße|strasse|gasse|allee|platz|weg"
LEADING_STREET_TYPES = (
    "[Rr]ue|[Aa]venue|[Bb]oulevard|[Cc]hemin|[Cc]alle|[Aa]venida|[Pp]laza|[Pp]aseo"
)

_YEAR = r"(?:1[5-9]|20)\d\d"
_DATE = rf"^(?:{_YEAR}([./-])\d\d\1\d\d|\d\d([./-])\d\d\2{_YEAR}|{_YEAR}[ /-]+{_YEAR})(?!\d)"
_EMAIL_LOCAL_CHAR = r"[\p{L}\p{N}._%+-]"
_DOT = r"(?:\.| ?[\[(]dot[\])] ?)"
_PROPER_NOUN = r"\p{Lu}[\p{L}'-]{1,24}+"
_PREFIXED_STREET = rf"(?:{LEADING_STREET_TYPES})(?: (?:de|du|des|del|la|las|los)(?= )){{0,2}}(?: {_PROPER_NOUN}){{1,3}}+"
_TOWN = rf"(?:, [0-9]{{4,5}} {_PROPER_NOUN}|,(?: {_PROPER_NOUN}){{1,3}}+, [A-Z]{{2}} [0-9]{{5}}(?:-[0-9]{{4}})?)?"
_PERSON_PREFIX = (
    rf"(?<!\p{{L}})(?:(?:{'|'.join(PERSON_TITLES)})\.?|{'|'.join(NAME_CUES)})"
)

GENERATORS = (
    CandidateGenerator(
        "secret",
        ":=",
        r"""[^\s"',;:=](?<=[:=] {0,2}["']?.)[^\s"',;]{5,}+""",
        SECRET_PREFIXES,
        SECRET_CUES,
    ),
    CandidateGenerator(
        "secret",
        NO_PREFILTER,
        r"[\w+/-]{20,}+(?:\.[\w-]{10,}+){0,2}+={0,2}",
        SECRET_PREFIXES,
        SECRET_CUES,
    ),
    CandidateGenerator(
        "mailbox",
        "@[(",
        rf"(?<!{_EMAIL_LOCAL_CHAR}){_EMAIL_LOCAL_CHAR}++(?:@| ?[\[(]at[\])] ?)[\p{{L}}\p{{N}}-]++(?:{_DOT}[\p{{L}}\p{{N}}-]++)*+",
        rf".*{_DOT}\p{{L}}{{2,12}}",
        "e?mail|contact|write|correo|courriel",
    ),
    CandidateGenerator(
        "phone_number",
        DIGITS,
        r"(?=[+(0-9])(?<![\w+./-])\+?\(?[0-9](?:[ ()./-]{0,2}+[0-9]){6,14}(?!\w|[./-][0-9])",
        r"(?:\+?1[ .-]?)?\(?[0-9]{3}[ ).-]{1,2}[0-9]{3}[ .-][0-9]{4}|\+[0-9 ().-]{9,}"
        r"|\(?0[1-9][0-9]{0,3}\)?(?:[ /-][0-9]{2,8}){1,4}",
        "(?:tele)?phone|tel|telefon|téléphone|teléfono|mobile|cell|fax|call|whatsapp",
    ),
    CandidateGenerator(
        "account_number",
        DIGITS,
        r"(?=[0-9])(?<![\w.-])(?:[0-9]{13,19}+|[0-9]{4}(?:[ -][0-9]{4}){3})(?!\w)",
        r"(?:4|5[1-5]|3[47]|6011|65).*",
        "card|visa|mastercard|amex|account|karte|carte|tarjeta",
        passes_luhn,
    ),
    CandidateGenerator(
        "iban",
        DIGITS,
        r"[A-Z](?<!\w.)[A-Z][0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?!\w)",
        r"[A-Z]{2}[0-9 ]{3}[A-Z]{0,4}[0-9 ]{10,}",
        "iban|account|bank|konto|compte|cuenta",
        lambda value: iban_remainder(value) == 1,
    ),
    CandidateGenerator(
        "national_id",
        DIGITS,
        r"[0-9](?<![\w.-].)[0-9]{2}[ -]?[0-9]{2}[ -]?[0-9]{4}(?![\w-])",
        r"[0-9]{3}-[0-9]{2}-[0-9]{4}",
        "ssn|social|taxpayer|passport",
    ),
    CandidateGenerator(
        "device_address",
        ":",
        r"(?<![\w:])(?:[0-9A-Fa-f]{0,4}+:){2,7}[0-9A-Fa-f]{1,4}(?![\w:])",
        r"(?:\w{2}:){5}\w{2}|(?:\w{1,4}:){7}\w{1,4}|\w{4}:(?:\w+:)*:.*",
        "ip(?:v)?|mac|address|host|client",
    ),
    CandidateGenerator(
        "device_address",
        "-",
        r"[0-9A-Fa-f](?<![\w-].)[0-9A-Fa-f](?:-[0-9A-Fa-f]{2}){5}(?![\w-])",
        ".*[A-Fa-f].*",
        "mac|address|host|client",
    ),
    CandidateGenerator(
        "secret",
        ["-----BEGIN "],
        r"-----BEGIN [A-Z0-9 ]++-----(?:(?:[^-]++|-(?!----))*+-----END [A-Z0-9 ]++-----|(?:\s++[\w+/=]{16,}+)++)",
        r"(?s)-----BEGIN [A-Z0-9 ]{0,20}PRIVATE KEY.*",
        SECRET_CUES,
    ),
    CandidateGenerator(
        "secret",
        ["password is ", "Passwort ist ", "passe est ", "contraseña es "],
        r"\S(?<=(?:password is|Passwort ist|passe est|contraseña es) .)(?:[^\s,;.]|[,;.](?=\S)){5,}+",
        r"\D*+\d.*",
        SECRET_CUES,
    ),
    CandidateGenerator(
        "national_id",
        DIGITS,
        r"[A-Z](?<![\w-].)[A-Z]?[0-9]{6,9}+[A-Z]?(?![\w-])",
        "[A-Z]{2}[0-9]{6}[A-D]",
        "passport|reisepass|passeport|pasaporte|licen[cs]e|insurance",
    ),
    CandidateGenerator(
        "birth_date",
        DIGITS,
        rf"(?=[0-9A-Z])(?<![\w./-])(?:\d\d?[./-]\d\d?[./-]{_YEAR}|{_YEAR}-\d\d-\d\d"
        rf"|\d\d?\.? (?:de )?\p{{L}}{{3,10}}+ (?:de )?{_YEAR}|[A-Z][a-z]{{2,8}}+ \d\d?, {_YEAR})(?!\w)",
        r".*(?:19[2-9]|20\d)\d.*",
        "born|birth(?:day|date)?|dob|geboren|geburtsdatum|née?|naissance|nacid[oa]|nacimiento",
    ),
    CandidateGenerator(
        "postal_address",
        DIGITS,
        rf"(?=[0-9\p{{Lu}}])(?<![\p{{L}}0-9])(?:[0-9]{{1,5}}+(?: {_PROPER_NOUN}){{1,3}} (?:{TRAILING_STREET_TYPES})(?!\p{{L}})"
        rf"|[0-9]{{1,4}}+,? {_PREFIXED_STREET}"
        rf"|(?:{_PREFIXED_STREET},?|{_PROPER_NOUN}(?= [0-9])(?<={STREET_SUFFIXES})) [0-9]{{1,3}}+[a-z]?(?!\w)){_TOWN}",
        ".*, .*[0-9]{4}.*",
        "address|ship|deliver|send|lives?|adresse|wohnt|habite|dirección|vive",
    ),
    CandidateGenerator(
        "person",
        [*PERSON_TITLES, *NAME_CUES],
        rf"(?=\p{{Lu}})(?<={_PERSON_PREFIX} )(?!(?:{'|'.join(PERSON_TITLES)})[. ]){_PROPER_NOUN}"
        rf"(?:(?: \p{{Lu}}\.| van| von| de)? {_PROPER_NOUN}){{0,2}}",
        rf"(?!.*\b(?:{NON_PERSON_WORDS})\b).*\p{{Ll}}",
        "|".join(PERSON_TITLES),
    ),
)


def find_rule_spans(text: Column) -> Column:
    """Return the spans in ``text`` that match ``RULES``, each with ``kind``, ``start`` and ``end``."""

    def apply_rule(rule: DetectionRule) -> Column:
        valid_matches = F.filter(
            find_regex_matches(text, rule.pattern, CONTEXT_CHARS),
            lambda match: rule.check(match.value),
        )
        return transform(
            valid_matches,
            lambda match: record(kind=lit(rule.kind), start=match.start, end=match.end),
        )

    return _collect_matches(RULES, apply_rule, text)


def find_candidate_spans(text: Column) -> Column:
    """Return the possibly overlapping matches of all ``GENERATORS``, with ``kind``, ``start``, ``end`` and ``features``."""

    def generate_candidates(generator: CandidateGenerator) -> Column:
        kind = lit(generator.kind)
        matches = find_regex_matches(text, generator.pattern, CONTEXT_CHARS)
        return transform(
            matches,
            lambda match: record(
                kind=kind, match=match, own=_generator_features(generator, match)
            ),
        )

    def add_shared_features(candidate: Column) -> Column:
        features = concat(candidate.own, _shared_features(candidate.match))
        return record(
            kind=candidate.kind,
            start=candidate.match.start,
            end=candidate.match.end,
            features=features,
        )

    return transform(
        _collect_matches(GENERATORS, generate_candidates, text), add_shared_features
    )


def _generator_features(generator: CandidateGenerator, match: Column) -> Column:
    return _to_feature_array(
        generator=lit(GENERATORS.index(generator)),
        is_typical=match.value.rlike(f"^(?:{generator.typical})$"),
        has_cue=_is_preceded_by(match, generator.cues),
        passes_check=generator.check(match.value),
    )


def _shared_features(match: Column) -> Column:
    length = F.length(match.value)

    def count_matches(pattern: str) -> Column:
        return regexp_count(match.value, lit(pattern))

    return _to_feature_array(
        length=length,
        digits=count_matches("[0-9]"),
        digit_share=count_matches("[0-9]") / length,
        capital_share=count_matches("[A-Z]") / length,
        separators=count_matches("[^A-Za-z0-9]"),
        class_changes=count_matches(
            "[0-9](?=[A-Za-z])|[a-z](?=[0-9A-Z])|[A-Z](?=[0-9])"
        )
        / length,
        is_hexadecimal=match.value.rlike("^[0-9A-Fa-f]++$"),
        is_date=match.value.rlike(_DATE),
        is_assigned=match.before.rlike(r"""[:=]\s*["']?$"""),
        has_harmless_cue=_is_preceded_by(match, NON_PII_CUES),
    )


def _is_preceded_by(match: Column, cue_pattern: str) -> Column:
    return match.before.rlike(
        rf"(?:(?<!\p{{L}})|(?=\p{{Lu}}\p{{Ll}}))(?iu:{cue_pattern})(?!\p{{L}})"
    )


def _to_feature_array(**features: Column) -> Column:
    return array(*(value.cast("double") for value in features.values()))


def _collect_matches(
    matchers: Sequence[DetectionRule | CandidateGenerator],
    search_fn: Callable[..., Column],
    text: Column,
) -> Column:
    """Concatenate the results of ``search_fn`` for all ``matchers``, evaluating each distinct ``needs`` prefilter once."""

    def search_with_prefilter(prefilter: Sequence[str]) -> Column:
        matches = concat(
            *(
                search_fn(matcher)
                for matcher in matchers
                if tuple(matcher.needs) == prefilter
            )
        )
        return when(any_of(map(text.contains, prefilter)), matches).otherwise(array())

    return concat(
        *map(
            search_with_prefilter,
            dict.fromkeys(tuple(matcher.needs) for matcher in matchers),
        )
    )
