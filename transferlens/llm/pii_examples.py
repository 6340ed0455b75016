"""Synthetic sentences with PII and hard negatives, used as training data when no annotated text is available."""

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat,
    create_map,
    format_string,
    from_json,
    inline,
    length,
    lit,
    pmod,
    replace,
    size,
    split,
    transform,
    when,
    xxhash64,
)

from transferlens.llm.expressions import let, record
from transferlens.llm.pii_candidates import DIGITS, iban_remainder, passes_luhn

LOWER = "abcdefghijklmnopqrstuvwxyz"
LETTERS = LOWER + LOWER.upper()

# In a template, each of these placeholders is replaced by a random character from its alphabet. "~" is the
# placeholder for a card's Luhn check digit, and "^^" for an IBAN's check digits.
ALPHABETS = {
    "#": DIGITS,
    "%": DIGITS + "abcdef",
    "?": LOWER,
    "&": LOWER.upper(),
    "$": LETTERS,
    "*": DIGITS + LETTERS,
}

NEUTRAL_PREFIXES = [
    "",
    "the ",
    "????? ???, ",
    "see (",
    "it was ",
    "????: ",
    "???? = ",
    '?????? = "',
]
CREDENTIAL_PREFIXES = [
    'token = "',
    "api_key=",
    "password: ",
    'SECRET_KEY = "',
    "Authorization: Bearer ",
    '"accessToken": "',
    "pwd=",
    "my key is ",
    "client_secret: '",
]
NUMBER_PREFIXES = [
    "order ",
    "invoice no. ",
    "tracking number: ",
    "ISBN ",
    "serial ",
    "ref: ",
    "total ",
    "timestamp=",
]
VERSION_PREFIXES = [
    "commit ",
    "sha256: ",
    "checksum = ",
    'etag: "',
    "build ",
    "revision ",
    'hash = "',
]
NAME_PREFIXES = ["Dear ", "my name is ", "Name: ", "je m'appelle ", "me llamo "]
NAME_FORMATS = ["&?????", "&??? &??????", "&???? &. &?????", "&??? von &????-&????"]
DATE_FORMATS = [
    "1#/0#/198#",
    "0#.1#.197#",
    "199#-0#-2#",
    "1# &???? 200#",
    "&?????? 2#, 196#",
]
PEM_TEMPLATE = (
    "-----BEGIN {0}-----\n" + "*" * 64 + "\n" + "*" * 10 + "==\n-----END {0}-----"
)

# Each entry is (PII kind or None for a negative example, possible prefixes, value formats).
TEMPLATES = [
    (
        "secret",
        CREDENTIAL_PREFIXES,
        [
            "%" * 32,
            "%" * 40,
            "%" * 64,
            "#" + "*" * 23,
            "#" + "*" * 39,
            "#" + "*" * 42 + "=",
        ],
    ),
    (
        "secret",
        CREDENTIAL_PREFIXES[:4],
        [
            "#*******",
            "&?????##!",
            "??????####",
            "#" + "*" * 13,
            "#&" * 20,
            "A##F#C##" * 5,
        ],
    ),
    (
        "secret",
        NEUTRAL_PREFIXES + CREDENTIAL_PREFIXES,
        [
            "AKIA#" + "&" * 15,
            "ghp_#" + "*" * 35,
            "sk-#" + "*" * 31,
            "xoxb-" + "#" * 11 + "-" + "*" * 24,
        ],
    ),
    (
        "secret",
        NEUTRAL_PREFIXES + CREDENTIAL_PREFIXES,
        ["eyJ#" + "*" * 16 + ".eyJ" + "*" * 30 + "." + "*" * 43],
    ),
    (
        "secret",
        NEUTRAL_PREFIXES + CREDENTIAL_PREFIXES,
        [
            "AKIA" + "&" * 16,
            "ASIA" + "&" * 16,
            "AIza" + "$" * 35,
            "ghp_" + "$" * 36,
            "sk-" + "$" * 32,
        ],
    ),
    ("secret", CREDENTIAL_PREFIXES, ["$" * 20, "$" * 24, "$" * 32, "$" * 40]),
    (
        None,
        [*NEUTRAL_PREFIXES, "the key to "],
        [
            "&" + "?" * 21,
            "?" * 34,
            "&???????&?????&??????&???",
            "???&???????&?&????&???",
            "&" * 20,
            "?????-??-???-???-??????",
            "????_???????_????????",
            "/???/?????/?????/???????",
            "&&&&&&&_&&&&&&_&&&&&&&",
        ],
    ),
    (
        None,
        NEUTRAL_PREFIXES,
        ["sk-?????-??????????-??????", "ASIA-&&&&&&&-&&&&&&&&", "-" * 30, "_" * 24],
    ),
    (
        None,
        NEUTRAL_PREFIXES + VERSION_PREFIXES,
        [
            "%" * 32,
            "%" * 40,
            "%" * 64,
            "%" * 8 + "-%%%%-%%%%-%%%%-" + "%" * 12,
            "#.##.#-rc#",
        ],
    ),
    (
        None,
        NEUTRAL_PREFIXES,
        [
            "?" * 7,
            "&" + "?" * 11,
            "?" * 22,
            "&" * 24,
            "????-???????-?????-####",
            "/???/?????/???#/???????",
            "######",
        ],
    ),
    (
        None,
        ["https:", "url = http:"],
        ["//???.example.org/?????/####", "//example.com/????-?????-????????-##"],
    ),
    (
        None,
        CREDENTIAL_PREFIXES,
        [
            "?" * 6,
            "?" * 9,
            "&???????",
            "???.???????()",
            "????_?????",
            "<????????>",
            "?" * 21,
        ],
    ),
    (
        "mailbox",
        [*NEUTRAL_PREFIXES, "mail ", "contact: "],
        ["é???.##@????.example.com", "???ü?@example.org", "?????@exämple.net"],
    ),
    (
        "mailbox",
        [*NEUTRAL_PREFIXES, "email: "],
        [
            "????? [at] example [dot] com",
            "???.????(at)example.org",
            "??????@example.com",
        ],
    ),
    (
        None,
        [*NEUTRAL_PREFIXES, "install "],
        ["?????@latest", "????@#.#.##", "root@?????", "???@##"],
    ),
    (
        "phone_number",
        [*NEUTRAL_PREFIXES, "call "],
        [
            "(###) 555-####",
            "###-555-####",
            "###.555.####",
            "+1 (###) 555-####",
            "+## ## #### ####",
        ],
    ),
    (
        "phone_number",
        [*NEUTRAL_PREFIXES, "Tel. "],
        ["02# #### ####", "06 ## ## ## ##", "03#/########", "(04#) ### ####"],
    ),
    (
        "phone_number",
        ["phone: ", "call me on ", "mobile ", "Fax ", "teléfono "],
        ["555-####", "#" * 10, "### ### ###", "#### ######"],
    ),
    (
        None,
        NEUTRAL_PREFIXES + NUMBER_PREFIXES,
        [
            "#" * 7,
            "#" * 8,
            "#" * 9,
            "#" * 10,
            "#" * 12,
            "1## ### ###",
            "1#.###.###",
            "1####.####",
        ],
    ),
    (
        None,
        NEUTRAL_PREFIXES + NUMBER_PREFIXES,
        [
            "20##-0#-1#",
            "1#/0#/19##",
            "0#.1#.20##",
            "0#/1#/20##",
            "19##-20##",
            "20##-0#-2# 1#",
            "(19##) ###",
        ],
    ),
    (
        None,
        NEUTRAL_PREFIXES + VERSION_PREFIXES,
        [
            "1##.###.##.###",
            "3##.#.##.###",
            "1#.#.#####",
            "1# ## ## ## ##",
            "978-#-###-#####-#",
            "+1 ### ###",
        ],
    ),
    (
        "account_number",
        [*NEUTRAL_PREFIXES, "card "],
        [
            "4" + "#" * 14 + "~",
            "#" * 15 + "~",
            "5### #### #### ###~",
            "37" + "#" * 12 + "~",
        ],
    ),
    (
        "account_number",
        ["card number: ", "Visa ", "account "],
        ["4" + "#" * 15, "####-####-####-####", "#" * 14],
    ),
    (
        None,
        NUMBER_PREFIXES,
        ["#" * 13, "#" * 15 + "~", "#" * 18, "####-####-####-####"],
    ),
    (
        None,
        NEUTRAL_PREFIXES,
        [
            "#" * 13,
            "#" * 16,
            "4" + "#" * 15,
            "#" * 19,
            "#### #### #### ####",
            "####-####-####-####",
        ],
    ),
    (
        "iban",
        [*NEUTRAL_PREFIXES, "IBAN "],
        [
            "DE^^" + "#" * 18,
            "GB^^ &&&& #### #### #### ##",
            "ES^^ #### #### #### #### ####",
        ],
    ),
    (
        None,
        NEUTRAL_PREFIXES + NUMBER_PREFIXES,
        ["&&##" + "#" * 9, "&&##&&##&&##&&", "&&" + "#" * 20],
    ),
    ("national_id", [*NEUTRAL_PREFIXES, "SSN "], ["###-##-####"]),
    (
        "national_id",
        ["SSN: ", "social security number ", "passport "],
        ["#" * 9, "### ## ####"],
    ),
    (None, NUMBER_PREFIXES, ["###-##-####"]),
    (
        "device_address",
        [*NEUTRAL_PREFIXES, "address "],
        [
            "%%:%%:%%:%%:%%:%%",
            "2001:db8:%%%%:%%%:%%%%:%%%%:%%:%%%%",
            "2001:db8::%%%%:%%",
            "fe80::%%%%:%%%%",
        ],
    ),
    (
        None,
        [*NEUTRAL_PREFIXES, "time "],
        ["1#:3#:4#", "#:0#:1#", "0#:1#:2#:###", "1#:9:#", "a::b"],
    ),
    (
        "device_address",
        [*NEUTRAL_PREFIXES, "MAC "],
        ["%%-%%-%%-%a-%%-%%", "0#-#A-#B-##-C#-##"],
    ),
    (None, NEUTRAL_PREFIXES + NUMBER_PREFIXES, ["1#-##-##-##-##-##"]),
    (
        "secret",
        NEUTRAL_PREFIXES + CREDENTIAL_PREFIXES,
        [
            PEM_TEMPLATE.format(f"{kind}PRIVATE KEY")
            for kind in ("", "RSA ", "OPENSSH ")
        ],
    ),
    (
        None,
        NEUTRAL_PREFIXES,
        [
            PEM_TEMPLATE.format(kind)
            for kind in ("PUBLIC KEY", "CERTIFICATE", "PGP SIGNATURE")
        ],
    ),
    (
        "secret",
        ["my password is ", "das Passwort ist "],
        ["??????#", "&?????##!", "#*********"],
    ),
    (None, ["the password is ", "la contraseña es "], ["?" * 6, "?" * 8, "???-??????"]),
    (
        "national_id",
        ["Passport number: ", "driving licence ", "insurance no. "],
        ["&#######", "&&######C", "&########"],
    ),
    (None, NEUTRAL_PREFIXES + NUMBER_PREFIXES, ["&#######", "&&######", "&&#########"]),
    (
        "birth_date",
        ["born on ", "Date of birth: ", "DOB ", "geboren am ", "née le "],
        DATE_FORMATS,
    ),
    (None, [*NEUTRAL_PREFIXES, "on ", "updated: ", "date: "], DATE_FORMATS),
    (None, ["born on ", "born "], ["1# &???? 17##", "&????? 2#, 18##"]),
    (
        "postal_address",
        [*NEUTRAL_PREFIXES, "ship to ", "Address: "],
        [
            "1## &????? Street",
            "2### &???? &???? Avenue, &???????, && #####",
            "&?????straße 1#, ##### &?????",
            "&????weg 2#",
            "1# rue de la &?????",
            "Calle de &????? 3#, ##### &?????",
        ],
    ),
    (
        "person",
        [*NAME_PREFIXES, "Mr. ", "ask Dr. ", "Dear Mrs ", "Frau ", "Madame "],
        NAME_FORMATS,
    ),
    (
        None,
        NAME_PREFIXES[:3],
        ["Customer", "Sir", "&?????? Team", "&????? Ltd", "&&&&&", "&???? Server"],
    ),
]


def generate_synthetic_examples(spark: SparkSession, count: int) -> DataFrame:
    """Generate ``count`` deterministic rows of ``text``, with the labeled PII spans in ``private``."""
    templates = from_json(
        lit(
            json.dumps(
                [
                    {"kind": kind, "leads": prefixes, "forms": formats}
                    for kind, prefixes, formats in TEMPLATES
                ]
            )
        ),
        "array<struct<kind: string, leads: array<string>, forms: array<string>>>",
    )
    sampled_df = spark.range(count).select(
        "id", inline(array(_pick_by_hash(templates, lit("template"))))
    )
    rendered_df = sampled_df.select(
        "kind",
        concat(
            lit("A line of "), _fill_template(_pick_by_hash(col("leads"), lit("lead")))
        ).alias("lead"),
        let(
            _fill_template(_pick_by_hash(col("forms"), lit("form"))), _with_check_digits
        ).alias("value"),
    )
    value_span = record(
        kind=col("kind"), start=length("lead"), end=length("lead") + length("value")
    )
    return rendered_df.select(
        concat("lead", "value", lit(", and so on.")).alias("text"),
        F.filter(array(value_span), lambda span: span.kind.isNotNull()).alias(
            "private"
        ),
    )


def _pick_by_hash(options: Column, *salts: Column) -> Column:
    return options[pmod(xxhash64("id", *salts), size(options))]


def _fill_template(template: Column) -> Column:
    alphabets = create_map(*(lit(text) for pair in ALPHABETS.items() for text in pair))

    def fill_placeholder(char: Column, index: Column) -> Column:
        return _pick_by_hash(split(coalesce(alphabets[char], char), ""), char, index)

    return array_join(transform(split(template, ""), fill_placeholder), "")


def _with_check_digits(value: Column) -> Column:
    card_candidates = transform(
        split(lit(DIGITS), ""), lambda digit: replace(value, lit("~"), digit)
    )
    iban_check_digits = 98 - iban_remainder(replace(value, lit("^^"), lit("00")))
    return (
        when(value.contains("~"), F.filter(card_candidates, passes_luhn)[0])
        .when(
            value.contains("^^"),
            replace(value, lit("^^"), format_string("%02d", iban_check_digits)),
        )
        .otherwise(value)
    )
