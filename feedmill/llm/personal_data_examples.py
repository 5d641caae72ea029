"""A small labelled dataset for bootstrapping a personal data tagger. All values are synthetic.

For better recall, teams should add examples from their own documents using the same schema.
"""

from __future__ import annotations

import re
import string
from random import Random

from pyspark.sql import DataFrame, SparkSession

from feedmill.operators.frames import create_literal_df

DEFAULT_EXAMPLE_COUNT = 3000
EXAMPLE_SCHEMA = (
    "text string, spans array<struct<kind: string, start: long, end: long>>"
)
LABELLED_KINDS = ("name", "address", "phone", "email", "ssn", "birth_date")

# Alternatives are separated by "|". {rule} expands another rule, "#" is a digit and {word} is a
# random pseudo-word. {Rule} capitalises the expansion and {RULE} converts it to upper case.
GRAMMAR_RULES = {
    "first": "james|mary|robert|linda|michael|susan|david|maria|thomas|anna|peter|laura|daniel"
    "|sofia|ahmed|fatima|carlos|elena|pierre|marie|hans|ingrid|olga|priya|kenji|john|sarah|emma",
    "last": "smith|johnson|garcia|miller|müller|dubois|tanaka|{word}|{word}|{word}|{word}|{word}",
    "name": "{First} {Last}|{First} {Last}|{Word} {Last}|{First} {LETTER}. {Last}",
    "road": "Street|Road|Avenue|Lane|Drive|Boulevard",
    "address": "{number} {Word} {road}|{number} {Word} {Word} {road}"
    "|{number} {Word} {road}, {Word}, {LETTER}{LETTER} #####|{number} {Word} {road}, Apt {number}",
    "phone": "(###) ###-####|###-###-####|###.###.####|+1 (###) ###-####|+## ### #######"
    "|0### #######|0## #### ####",
    "email": "{word}@{word}.{domain}|{word}.##@{word}#.example.{domain}"
    "|{word} [at] {word} [dot] {domain}|{word}(at){word}.{domain}|{word} at {word} dot {domain}",
    "domain": "com|org|net|edu",
    "ssn": "###-##-####",
    "birth_date": "{date}",
    "date": "##/##/19##|19##-##-##|##.##.20##|{month} ##, 19##|20##-##-##",
    "month": "January|March|April|June|July|October|December",
    "number": "#|##|###|####",
    "title": "Mr.|Mrs.|Ms.|Dr.|Prof.|Mr|Mrs|Herr|Frau|Madame|Monsieur|Señor|Señora",
    "personal": "{title} {name}|{title} {name}|my name is {name}|Dear {name},|Name: {name}"
    "|signed by {name}|contact {name}|Regards, {name}|{address}|lives at {address}"
    "|Address: {address}|ship to {address}|{phone}|{phone}|call {phone}|Tel: {phone}"
    "|phone {phone}|{email}|{email}|write to {email}|{ssn}|SSN: {ssn}"
    "|social security number {ssn}|born on {birth_date}|DOB: {birth_date}"
    "|date of birth: {birth_date}",
    "lookalike": "{date}|on {date}|updated: {date}|version #.#.|Version #.##.#|$#,###.##|page ##"
    "|####-####|##-##|ISBN 978-#-##-######-#|order ########|{number} {word}|{number} {Word}"
    "|##:##|##%|###.##.###.##|################|#### #### #### ####|(####)|the {Word} {road}"
    "|{Word} {Word}|the {Word} {Word} {Word}, {word}|is {Word} {word}|{WORD} {Word} {Word}"
    "|{Word}, {Word}, {Word},|{Word} {Word} {Word} {Word} {Word}|{WORD}!! {WORD}!! {COMMON}!!"
    "|{word}{mark}{mark} {word}{mark}|{word} {mark} {word}|{word}.{word}|www.{word}.{domain}"
    "|{Word}. {Word}. {Word}|{word} at {word}|{Common}. {Word} {word}|{code}|{code}|{word}={code}"
    '|{word} = "{code}"|{CODE}|{stutter}|{stutter}|{Common} {Common} {Common} {Common} {Common}'
    "|{word}.{mark}{mark}{mark} {LETTER}{mark}{mark}{mark} {Word}{mark}{mark}{mark}"
    "|{headline}|{headline}|{headline}|{LETTER} {mark} {Word} {mark} {word}",
    "headline": "{Word} {Word}|{Word} {Word} {Word} {Word} {Word} {Word} {Word} {Word} {headline}"
    "|{Word} {Common} {Word} {Word} {Common} {Common} {headline}|{Word}, {Word}, {headline}",
    "code": "{chunk}{chunk}{chunk}{chunk}|{chunk}{chunk}{code}",
    "chunk": "#{letter}|##{letter}|###{letter}{letter}|####{letter}|{letter}{letter}{number}",
    "stutter": "{letter}{letter} {common} {letter}{letter}|{letter}{letter} {common} {stutter}"
    "|{letter} {letter} {letter} {letter} {stutter}|{word} at at at at {stutter}",
    "common": "the|of|and|a|to|in|is|that|it|for|was|on|with|as|by|at|my|de|la|el|que|der|die|und",
    "plain": "{word}|{word}|{word}|{word}|{common}|{common}|{word},|{word}. {Word}"
    "|{word}. {Common}",
    "filler": "{plain}|{plain} {plain}|{plain} {plain} {filler}",
    "topic": "{personal}|{lookalike}",
    "line": "{topic}|{topic} {filler}.|{Word} {filler} {topic}.|{filler}. {topic} {Word} {filler}"
    "|{Common} {filler} {topic} {filler}.|{filler} {topic}, {filler} {topic} {filler}",
}


def _expand_rule(rule: str, rng: Random) -> list[tuple[str | None, str]]:
    """Randomly expand a rule into (kind, text) segments, with kind None for unlabelled text."""
    name = rule.lower()
    if name in ("word", "letter"):
        length = rng.randint(2, 11) if name == "word" else 1
        segments = [
            (None, "".join(rng.choices(string.ascii_lowercase + "éñ", k=length)))
        ]
    elif name == "mark":
        segments = [(None, rng.choice(string.punctuation))]
    else:
        template = rng.choice(GRAMMAR_RULES[name].split("|"))
        template = re.sub("#", lambda _: rng.choice(string.digits), template)
        segments = [
            segment
            for subrule, literal in re.findall(r"\{(\w+)\}|([^{]+)", template)
            for segment in (
                _expand_rule(subrule, rng) if subrule else [(None, literal)]
            )
        ]
    text = "".join(text for _, text in segments)
    if rule != name:
        return [(None, text.upper() if rule.isupper() else text.capitalize())]
    return [(name, text)] if name in LABELLED_KINDS else segments


def generate_training_examples(
    spark: SparkSession, count: int = DEFAULT_EXAMPLE_COUNT, seed: int = 0
) -> DataFrame:
    """Generate `count` lines with labelled `spans`. About half the mentions are hard negatives."""
    rng, rows = Random(seed), []
    for _ in range(count):
        line, spans = "", []
        for kind, text in _expand_rule("line", rng):
            if kind:
                spans.append((kind, len(line), len(line) + len(text)))
            line += text
        rows.append((line, spans))
    return create_literal_df(spark, EXAMPLE_SCHEMA, rows)
