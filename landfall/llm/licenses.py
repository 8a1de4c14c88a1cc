"""License notices in texts, by ordered signature rules.

A text becomes lower-case words.  Few keywords tell whether it can hold a notice at all, and each
signature's own keyword whether its regular expression runs.  Signatures apply in order, from the
fullest wording to bare names, and each takes what it matches out of the text.  So a later signature
can't match within an earlier one's interval, and two that overlap resolve to the first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Phrases that are counted with their places, and their labels.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

#: Label, keyword and name of each license, as a regular expression over words with single blanks.
#: A license stands before those whose names lie within its own.
LICENSES = """
agpl-3.0 | affero | (gnu )?affero general public licen[sc]e as published by the free software foundation( inc)? (either )?version 3( of the licen[sc]e)?
lgpl-3.0 | lesser | (gnu )?lesser general public licen[sc]e as published by the free software foundation( inc)? (either )?version 3( of the licen[sc]e)?
lgpl-2.1 | lesser | (gnu )?lesser general public licen[sc]e as published by the free software foundation( inc)? (either )?version 2 1( of the licen[sc]e)?
lgpl-2.0 | library | (gnu )?library general public licen[sc]e as published by the free software foundation( inc)? (either )?version 2( of the licen[sc]e)?
gpl-3.0 | general public | (gnu )?general public licen[sc]e as published by the free software foundation( inc)? (either )?version 3( of the licen[sc]e)?
gpl-2.0 | general public | (gnu )?general public licen[sc]e as published by the free software foundation( inc)? (either )?version 2( of the licen[sc]e)?
agpl-3.0 | affero | (gnu )?affero general public licen[sc]e( (version |v )?3( 0)?)?( only| or later)?
agpl-3.0 | agpl | agpl ?(v ?)?(3( 0)?)?( only| or later)?
lgpl-3.0 | lesser | (gnu )?lesser general public licen[sc]e (version |v ?)3( 0)?( or later)?
lgpl-2.1 | lesser | (gnu )?lesser general public licen[sc]e (version |v ?)2 1( or later)?
lgpl | lesser | (gnu )?lesser general public licen[sc]e
lgpl-2.0 | library | (gnu )?library general public licen[sc]e( version 2( 0)?)?
lgpl-3.0 | lgpl | lgpl ?v? ?3( 0)?( only| or later)?
lgpl-2.1 | lgpl | lgpl ?v? ?2 1( only| or later)?
gpl-3.0 | general public | (gnu )?general public licen[sc]e (version |v ?)3( 0)?( or later)?
gpl-2.0 | general public | (gnu )?general public licen[sc]e (version |v ?)2( 0)?( or later)?
gpl-1.0 | general public | (gnu )?general public licen[sc]e (version |v ?)1( 0)?( or later)?
gpl | general public | (gnu )?general public licen[sc]e
gpl-3.0 | gpl | gpl ?v? ?3( 0)?( only| or later)?
gpl-2.0 | gpl | gpl ?v? ?2( 0)?( only| or later)?
lgpl | lgpl | lgpl
gpl | gpl | gpl
gfdl | documentation | (gnu )?free documentation licen[sc]e( (version |v ?)1 [123])?( or later)?
gfdl | gfdl | gfdl( 1 [123])?
apache-2.0 | apache | apache (software )?licen[sc]e (version |v ?)?2( 0)?
apache-1.1 | apache | apache (software )?licen[sc]e (version |v ?)?1 1
apache-1.0 | apache | apache (software )?licen[sc]e (version |v ?)?1 0
apache-2.0 | apache | apache 2( 0)?
apache | apache | apache (software )?licen[sc]e
bsd-4-clause | bsd | (bsd (4|four) clause|original bsd)( licen[sc]e)?
bsd-3-clause | bsd | (bsd (3|three) clause|(new|revised|modified) bsd|3 clause bsd)( licen[sc]e)?
bsd-2-clause | bsd | (bsd (2|two) clause|simplified bsd|freebsd|2 clause bsd)( licen[sc]e)?
0bsd | bsd | (0bsd|zero clause bsd|bsd zero clause)( licen[sc]e)?
bsd | bsd | bsd (style )?licen[sc]e
mit-0 | mit | mit (0|no attribution)( licen[sc]e)?
mit | mit | (the )?mit (x11 )?licen[sc]e
mit | permission is hereby | permission is hereby granted free of charge to any person obtaining a copy
x11 | x11 | x11 licen[sc]e
isc | isc | isc licen[sc]e
isc | permission to use | permission to use copy modify and (or )?distribute this software for any purpose
mpl-2.0 | mozilla | mozilla public licen[sc]e (version |v ?)?2( 0)?
mpl-1.1 | mozilla | mozilla public licen[sc]e (version |v ?)?1 1
mpl-1.0 | mozilla | mozilla public licen[sc]e (version |v ?)?1 0
mpl | mozilla | mozilla public licen[sc]e
mpl-2.0 | mpl | mpl ?v? ?2( 0)?
mpl-1.1 | mpl | mpl ?v? ?1 1
mpl | mpl | mpl
epl-2.0 | epl | epl ?v? ?2( 0)?
epl-1.0 | epl | epl ?v? ?1( 0)?
epl-2.0 | eclipse | eclipse public licen[sc]e (version |v ?)?2( 0)?
epl-1.0 | eclipse | eclipse public licen[sc]e (version |v ?)?1( 0)?
epl | eclipse | eclipse public licen[sc]e
edl-1.0 | eclipse | eclipse distribution licen[sc]e( (version |v ?)?1( 0)?)?
eupl-1.2 | european | european union public licen[sc]e (version |v ?)?1 2
eupl-1.1 | european | european union public licen[sc]e (version |v ?)?1 1
eupl | european | european union public licen[sc]e
cddl-1.1 | development and distribution | common development and distribution licen[sc]e (version |v ?)?1 1
cddl-1.0 | development and distribution | common development and distribution licen[sc]e( (version |v ?)?1( 0)?)?
cpl-1.0 | common public | common public licen[sc]e( (version |v ?)?1( 0)?)?
cpal-1.0 | common public attribution | common public attribution licen[sc]e( (version |v ?)?1( 0)?)?
bsl-1.0 | boost | boost software licen[sc]e( (version |v ?)?1( 0)?)?
busl-1.1 | business | business source licen[sc]e( (version |v ?)?1 1)?
sspl-1.0 | server side | server side public licen[sc]e( (version |v ?)?1)?
elastic-2.0 | elastic | elastic licen[sc]e( (version |v ?)?2( 0)?)?
artistic-2.0 | artistic | artistic licen[sc]e (version |v ?)?2( 0)?
artistic-1.0 | artistic | artistic licen[sc]e( (version |v ?)?1( 0)?)?
zlib | zlib | zlib( libpng)? licen[sc]e
libpng | libpng | libpng licen[sc]e
openssl | openssl | openssl licen[sc]e
php-3.01 | php | php licen[sc]e( (version |v ?)?3 ?01)?
python-2.0 | python | python (software foundation )?licen[sc]e( (version |v ?)?2( 0)?)?
ruby | ruby | ruby licen[sc]e
postgresql | postgresql | postgresql licen[sc]e
unicode | unicode | unicode licen[sc]e( agreement)?
w3c | w3c | w3c (software )?(notice and )?licen[sc]e
wtfpl | wtfpl | wtfpl
wtfpl | what the | do what the fuck you want to public licen[sc]e
unlicense | unlicen | (the )?unlicen[sc]e
upl-1.0 | universal permissive | universal permissive licen[sc]e( (version |v ?)?1( 0)?)?
ms-pl | microsoft public | microsoft public licen[sc]e
ms-rl | microsoft reciprocal | microsoft reciprocal licen[sc]e
afl-3.0 | academic free | academic free licen[sc]e( (version |v ?)?3( 0)?)?
osl-3.0 | open software | open software licen[sc]e( (version |v ?)?3( 0)?)?
ofl-1.1 | open font | (sil )?open font licen[sc]e( (version |v ?)?1 1)?
odbl-1.0 | open database | open database licen[sc]e( (version |v ?)?1( 0)?)?
odc-by-1.0 | data commons attribution | open data commons attribution licen[sc]e( (version |v ?)?1( 0)?)?
pddl-1.0 | public domain dedication and | public domain dedication and licen[sc]e
cdla-permissive-2.0 | community data | community data licen[sc]e agreement permissive( (version |v ?)?2( 0)?)?
cdla-sharing-1.0 | community data | community data licen[sc]e agreement sharing( (version |v ?)?1( 0)?)?
ogl-3.0 | open government | open government licen[sc]e( (version |v ?)?3( 0)?)?
ogl | open government | open government licen[sc]e
etalab-2.0 | etalab | (licence ouverte etalab|etalab open licen[sc]e)( (version |v ?)?2( 0)?)?
openrail | rail | (creativeml |bigscience |bigcode )?open ?rail( m)?( licen[sc]e)?
llama | llama | llama [1-9]( [0-9])? community licen[sc]e( agreement)?
cecill-2.1 | cecill | cecill( (version |v ?)?2 1)?
mulan-psl-2.0 | mulan | mulan (permissive software licen[sc]e|psl)( (version |v ?)?2)?
beerware | beer | beer ?ware licen[sc]e
cc-by-nc-nd | noncommercial no | (creative commons )?attribution non ?commercial no ?deriv(ative)?s
cc-by-nc-sa | share | (creative commons )?attribution non ?commercial share ?alike
cc-by-nc | commercial | (creative commons )?attribution non ?commercial
cc-by-nd | deriv | (creative commons )?attribution no ?deriv(ative)?s
cc-by-sa | share | (creative commons )?attribution share ?alike
cc-by-nc-nd | cc by nc nd | cc by nc nd( [1-4] [05])?
cc-by-nc-sa | cc by nc sa | cc by nc sa( [1-4] [05])?
cc-by-nc | cc by nc | cc by nc( [1-4] [05])?
cc-by-nd | cc by nd | cc by nd( [1-4] [05])?
cc-by-sa | cc by sa | cc by sa( [1-4] [05])?
cc0-1.0 | cc0 | cc0( 1 0)?( universal)?
cc-by | creative commons attribution | creative commons attribution( [1-4] [05])?
creative-commons | creative commons | creative commons( licen[sc]e)?
public-domain | public domain | (in|into|to) the public domain
""".strip()

#: Short names that mean a license only after a grant's wording.
SHORT_NAMES = """
apache | apache | apache
bsd | bsd | bsd
mit | mit | mit
isc | isc | isc
epl | epl | epl
eupl | eupl | eupl
cddl | cddl | cddl
zlib | zlib | zlib
""".strip()

#: Sentences of the licenses' own texts, which needn't name them.
WORDINGS = """
bsd | redistribution and use | redistribution and use in source and binary forms
bsd-3-clause | neither the name | neither the names? of .{1,200}? may be used to endorse or promote products
bsd-4-clause | advertising materials | all advertising materials mentioning features or use of this software
bsl-1.0 | permission is hereby | permission is hereby granted free of charge to any person or organization obtaining a copy
zlib | altered source | altered source versions must be plainly marked as such
unlicense | unencumbered | this is free and unencumbered software( released into the public domain)?
cc0-1.0 | waived all | waived all copyright and related or neighbou?ring rights
""".strip()

#: Wordings that need no license's name, after all others.
NOTICES = """
proprietary | confidential | (proprietary and confidential|confidential and proprietary)
proprietary | proprietary | proprietary licen[sc]e
copyright | copyright | copyright (c )?(19|20)[0-9][0-9]
source-available | source available | source available licen[sc]e
spdx | spdx | spdx licen[sc]e identifier
""".strip()

#: Wordings in which a name is a grant and not just mentioned.
GRANTS = ("(licen[sc]ed|released|distributed|available|published|provided) under (the )?(terms of )?(the )?",
          "spdx licen[sc]e identifier ", "licen[sc]e ")

GATE = "licen[sc]|copyright|proprietary|public domain|creative commons|permission| cc | cc0 |attribution|gpl|gfdl|spdx|bsd|wtfpl|mpl|cecill|apache 2|open rail|openrail|mulan| mit 0 "
GATE += "|redistribution and|neither the name|advertising materials|altered source|unencumbered| epl|under (the )?(terms of )?(the )?(apache|mit|isc|eupl|cddl|zlib) "


def signatures() -> list[tuple[str, str, str, bool]]:
    """(label, keyword, pattern, is a grant) in order: own texts, each grant's wording with every name, the bare names."""
    wordings, names, short, notices = ([[x.strip() for x in line.split(" | ")] for line in rules.splitlines()]
                                       for rules in (WORDINGS, LICENSES, SHORT_NAMES, NOTICES))
    grant = "|".join(GRANTS)
    return ([(label, word, f" ({name}) ", True) for label, word, name in wordings]
            + [(label, word, f" ({grant})({name}) ", True) for label, word, name in [*names, *short]]
            + [(label, word, f" ({name}) ", False) for label, word, name in [*names, *notices]])


def _notices(text: Column) -> Column:
    """Struct (rest, labels, grants) after all signatures whose keyword the text holds."""
    rules = F.array(*[F.struct(F.lit(label).alias("label"), F.lit(word).alias("word"), F.lit(pattern).alias("pattern"),
                               F.lit(grant).alias("grant")) for label, word, pattern, grant in signatures()])
    nothing = F.struct(text.alias("rest"), F.array().cast("array<string>").alias("labels"), F.lit(0).alias("grants"))

    def apply(state: Column, rule: Column) -> Column:
        return F.when(F.regexp_like(state["rest"], rule["pattern"]), F.struct(
            F.regexp_replace(state["rest"], rule["pattern"], F.lit(" | ")).alias("rest"),
            F.array_append(state["labels"], rule["label"]).alias("labels"),
            (state["grants"] + rule["grant"].cast("int")).alias("grants"))).otherwise(state)

    return F.aggregate(F.filter(rules, lambda r: F.contains(text, r["word"])), nothing, apply)


def license_notices(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """``docs`` with a struct ``licenses`` that holds what a text says about its license.

    Fields: ``n_words``; ``n_base``, ``first_word`` and ``last_word`` for the places of :data:`PHRASES`;
    ``base_labels`` and ``labels``, distinct and sorted; ``score``, 0 without any label, 1 for a stated
    grant or a phrase, 0.5 for a bare mention.  Null and empty texts have no words.  A column of
    ``docs`` named ``licenses`` is replaced.
    """
    # Non-ASCII letters are word characters in either case, so lower() splits words like ASCII lower-casing.
    words = F.trim(F.regexp_replace(F.lower(F.coalesce(F.col(f"`{text_column}`"), F.lit(""))),
                                    "[\\x00-\\x2F\\x3A-\\x60\\x7B-\\x7F]+", "  "))
    # Each word has blanks of its own, so that phrases which follow each other don't share one.
    table = docs.select(F.struct("*").alias("row"), F.concat(F.lit(" "), words, F.lit(" ")).alias("words"))

    def blanks(text: Column) -> Column:
        return F.length(text) - F.length(F.replace(text, F.lit(" "), F.lit("")))

    count = F.when(F.col("words") == "  ", 0).otherwise(F.floor(blanks(F.col("words")) / 2))
    table = table.select("row", "words", count.cast("long").alias("n_words"))
    places = []
    for phrase, label in PHRASES.items():
        spaced = f" {phrase.replace(' ', '  ')} "
        size = phrase.count(" ") + 1
        places.append(F.when(F.contains("words", F.lit(spaced)), F.struct(
            F.lit(label).alias("label"),
            F.floor((F.length("words") - F.length(F.replace("words", F.lit(spaced), F.lit("")))) / len(spaced)).alias("n"),
            F.floor(blanks(F.substring_index("words", spaced, 1)) / 2).alias("first"),
            (F.col("n_words") - size - F.floor(blanks(F.substring_index("words", spaced, -1)) / 2)).alias("last"))))
    table = table.select("row", "n_words", F.array_compact(F.array(*places)).alias("base"), F.when(
        F.regexp_like("words", F.lit(GATE.replace(" ", "  ?"))), F.replace("words", F.lit("  "), F.lit(" "))).alias("text"))
    table = table.select("row", "n_words", "base", F.when(F.col("text").isNotNull(), _notices(F.col("text"))).alias("found"))
    base = F.array_sort(F.transform("base", lambda b: b["label"]))
    labels = F.array_sort(F.array_union(base, F.coalesce("found.labels", F.array().cast("array<string>"))))
    return table.select("row", F.struct(
        "n_words", F.aggregate("base", F.lit(0).cast("long"), lambda a, b: a + b["n"]).alias("n_base"),
        F.array_min(F.transform("base", lambda b: b["first"])).alias("first_word"),
        F.array_max(F.transform("base", lambda b: b["last"])).alias("last_word"),
        base.alias("base_labels"), labels.alias("labels"),
        F.when(F.size(labels) == 0, 0.0).when((F.size("base") > 0) | (F.col("found.grants") > 0), 1.0).otherwise(0.5).alias("score"),
    ).alias("licenses")).select(*[F.col("row")[c].alias(c) for c in docs.columns if c != "licenses"], "licenses")
