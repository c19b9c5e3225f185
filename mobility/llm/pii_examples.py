"""Synthetic training data for bootstrapping the PII tagger.

All names, numbers and addresses are generated from the templates below. Add labelled rows from
your own corpus to train the tagger on more entity types and contexts.
"""

import random
import re
import string

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

# Placeholders: # is a digit, ^ an uppercase letter, ~ a hex digit, _ a word, ` a capitalised word.
PII_TEMPLATES = {
    "email": [
        "_@_.com",
        "_._@_.org",
        "_.##@_#._.net",
        "_ [at] _ [dot] com",
        "_(at)_(dot)org",
        "_._ [at] _ [dot] org",
        "_[at]_.net",
        "_ at _ dot com",
    ],
    "ip": [
        "2001:db8:~~~~:~~~~:~~~~:~~~~:~~~~:~~~~",
        "2001:db8::~~~~:~~~",
        "fe80::~~~~:~~~~:~~~~",
    ],
    "phone": [
        "(###) ###-####",
        "###-###-####",
        "+# (###) ###-####",
        "+## ## #### ####",
    ],
    "announced phone": [
        "##########",
        "### ### ####",
        "###-####",
        "## ## ## ## ##",
        "#### #######",
    ],
    "announced card": [
        "#### #### #### ####",
        "####-####-####-####",
        "################",
    ],
    "id": ["###-##-####"],
    "announced id": ["#########", "^########", "### ## ####"],
    "announced name": ["` `", "` `", "` ^. `", "`", "`", "` `-`"],
    "address": ["### ` Street", "## ` Road", "#### ` ` Avenue", "# ` Lane"],
}
CONTEXTS = {
    "announced phone": [
        "phone: ",
        "Tel. ",
        "call ",
        "call me on ",
        "mobile number ",
        "Fax: ",
    ],
    "announced card": [
        "card ",
        "Visa: ",
        "card number ",
        "card no. ",
        "card number is ",
    ],
    "announced id": ["SSN: ", "SSN ", "passport no. ", "social security number "],
    "announced name": [
        "Mr. ",
        "Mrs ",
        "Dr. ",
        "Frau ",
        "Dear ",
        "my name is ",
        "Name: ",
    ],
}
# Hard negatives: text that resembles PII but should not be tagged.
NON_PII_TEMPLATES = [
    *["#", "##", "###", "####", "#####", "########", "##########", "################"],
    *[
        "####-##-##",
        "##/##/####",
        "##:##:##",
        "##:##",
        "####-####",
        "###-###",
        "###-#-##-######-#",
    ],
    *["(###)", "(####)", "[##]"],
    *[
        "#.#",
        "#.#.#",
        "#.##.#.####",
        "###.###.##.###",
        "##.###.###.#",
        "$#,###.##",
        "##%",
    ],
    *["#### #### #### ####", "####-####-####-####", "### ### ###", "+##", "+# ###"],
    *[
        "~~~~~~~~",
        '_ = "~~~~~~~~~~~~~~~~~~~~~~~~"',
        "_=~~~~~~~~~~~~~~",
        "^^^^#^^##^^^^^^#^^^^",
    ],
    *[
        "https://_.com/_",
        "www._.org",
        "@_",
        "_::_",
        "_ at _",
        "at _ _",
        "_ dot _",
        "_ [_] _",
    ],
    *[
        "` `",
        "` ` `",
        "` ` ` `",
        "^^^ ` `",
        "^^ ^^-^^ #.#",
        "`, ` #.#",
        "## ` _",
        "^. `",
        "`: `",
    ],
    *[
        "^ ^ ^ ^ ^ ^ ^ ^ ^ ^ ^ ^",
        "` ` ` ` ` ` ` ` ` `",
        "^. ^. ^. ^. ^. ^.",
        "`-` `-` `-`",
    ],
    *[
        "_ call _",
        "_ card _",
        "name _ _",
        "dear _",
        "_ street _",
        "_ road",
        "phone _",
        "_ net _",
    ],
]


def generate_synthetic_examples(
    spark: SparkSession, count: int = 3000, seed: int = 0
) -> DataFrame:
    """Lines of filler words, as ``text``, with the ``spans`` of the personal data among them."""
    rng = random.Random(seed)
    rows = [_generate_example(rng) for _ in range(count)]
    schema = "text string, spans array<struct<kind: string, start: int, end: int>>"
    return spark.createDataFrame(pa.Table.from_pylist(rows), schema)


def _generate_example(rng: random.Random) -> dict:
    text, spans = _generate_filler(rng), []
    for _ in range(rng.choice([1, 1, 2])):
        kind = rng.choice([*PII_TEMPLATES, "announced name"])
        if rng.random() < 0.5:
            text += _fill_template(rng, rng.choice(NON_PII_TEMPLATES))
        else:
            text += rng.choice(CONTEXTS.get(kind, [""]))
            start = len(text)
            text += _fill_template(rng, rng.choice(PII_TEMPLATES[kind]))
            spans.append({"kind": kind.split()[-1], "start": start, "end": len(text)})
        suffixes = [" _ ", ", _ ", ". ` ", "\n", " _ " if "name" in kind else " ` "]
        text += _fill_template(rng, rng.choice(suffixes)) + _generate_filler(rng)
    return {"text": text.rstrip(), "spans": spans}


def _generate_filler(rng: random.Random) -> str:
    """Generate a few filler words, occasionally with repeated tokens, all caps or symbols."""
    prose_templates = ["_", "_", "_", "_", "_,", "_. `", "`", "at", "_. `. `"]
    if rng.random() < 0.02:
        return (
            f"{_fill_template(rng, rng.choice([*prose_templates, '^', '`.', '#']))} "
            * 12
        )
    templates = rng.choice(
        [prose_templates] * 6
        + [["^^^^!!", "^^", "^!!"], ["_***", "_$$$", "_ |", "`%%%"]]
    )
    return "".join(
        _fill_template(rng, rng.choice(templates)) + " "
        for _ in range(rng.randrange(4))
    )


def _fill_template(rng: random.Random, template: str) -> str:
    def generate_word() -> str:
        return "".join(rng.choices(string.ascii_lowercase, k=rng.randrange(1, 9)))

    generators = {
        "#": lambda: rng.choice(string.digits),
        "^": lambda: rng.choice(string.ascii_uppercase),
        "~": lambda: rng.choice("0123456789abcdef"),
        "_": generate_word,
        "`": lambda: rng.choice(string.ascii_uppercase) + generate_word(),
    }
    return re.sub("[#^~_`]", lambda match: generators[match[0]](), template)
