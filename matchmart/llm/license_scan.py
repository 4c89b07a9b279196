"""License detection by ordered signature rules.

Each rule is a regular expression over the words of a text, with a keyword that must occur before
the expression is tried, a label and a weight.  Rules stand in order of priority: a detection that
lies inside one of an earlier rule is a part of it and is dropped.
"""

from __future__ import annotations

import json
import re
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchmart.llm.expressions import let, word_text

# Plain mentions that are always reported, with their labels.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

# label: keyword, and expressions for the name as texts write it (lower case, words by one space).
LICENSES = {
    "agpl": ("affero", "(?:gnu )?affero general public"),
    "lgpl": ("lesser", "(?:gnu )?lesser general public"),
    "lgpl-library": ("library", "(?:gnu )?library general public"),
    "gpl": ("general", "(?:gnu )?general public"),
    "gpl-short": ("gpl", "(?:gnu )?gpl(?:v?[23])?"),
    "lgpl-short": ("lgpl", "(?:gnu )?lgpl(?:v?[23])?"),
    "agpl-short": ("agpl", "(?:gnu )?agpl(?:v?3)?"),
    "apache": ("apache", "apache(?: software)?"),
    "mit": ("mit", "(?:the )?mit(?: x11)?"),
    "x11": ("x11", "x11"),
    "bsd-2": ("bsd", "(?:2 clause|simplified|freebsd) bsd|bsd 2 clause"),
    "bsd-3": ("bsd", "(?:3 clause|new|modified|revised) bsd|bsd 3 clause"),
    "bsd-4": ("bsd", "(?:4 clause|original) bsd|bsd 4 clause"),
    "bsd": ("bsd", "bsd(?: style)?"),
    "0bsd": ("0bsd", "0bsd"),
    "isc": ("isc", "isc"),
    "mpl": ("mozilla", "mozilla public"),
    "mpl-short": ("mpl", "mpl"),
    "epl": ("eclipse", "eclipse public"),
    "edl": ("eclipse", "eclipse distribution"),
    "eupl": ("european", "european union public"),
    "cddl": ("common", "common development and distribution"),
    "cpl": ("common", "common public"),
    "cc0": ("cc0", "cc0(?: 1 0)?(?: universal)?"),
    "cc-by-nc-nd": ("creative", "creative commons attribution non ?commercial no ?deriv(?:ative|ate)?s(?: works)?"),
    "cc-by-nc-sa": ("creative", "creative commons attribution non ?commercial share ?alike"),
    "cc-by-nc": ("creative", "creative commons attribution non ?commercial"),
    "cc-by-nd": ("creative", "creative commons attribution no ?deriv(?:ative|ate)?s(?: works)?"),
    "cc-by-sa": ("creative", "creative commons attribution share ?alike"),
    "cc-by": ("creative", "creative commons attribution"),
    "cc": ("creative", "creative commons"),
    "cc-by-nc-nd-short": ("cc", "cc by nc nd"),
    "cc-by-nc-sa-short": ("cc", "cc by nc sa"),
    "cc-by-nc-short": ("cc", "cc by nc"),
    "cc-by-nd-short": ("cc", "cc by nd"),
    "cc-by-sa-short": ("cc", "cc by sa"),
    "cc-by-short": ("cc", "cc by"),
    "gfdl": ("documentation", "(?:gnu )?free documentation"),
    "artistic": ("artistic", "(?:perl )?artistic"),
    "zlib": ("zlib", "zlib(?: libpng)?"),
    "libpng": ("libpng", "libpng"),
    "boost": ("boost", "boost software"),
    "unlicense": ("unlicense", "(?:the )?unlicense"),
    "wtfpl": ("wtfpl", "wtfpl"),
    "python": ("python", "python(?: software foundation)?"),
    "php": ("php", "php"),
    "ruby": ("ruby", "ruby"),
    "openssl": ("openssl", "openssl(?: ssleay)?"),
    "ofl": ("font", "(?:sil )?open font"),
    "odbl": ("database", "open (?:data commons open )?database"),
    "odc-by": ("data", "open data commons attribution"),
    "pddl": ("dedication", "public domain dedication(?: and)?"),
    "ms-pl": ("microsoft", "microsoft public"),
    "ms-rl": ("microsoft", "microsoft reciprocal"),
    "ibm": ("ibm", "ibm public"),
    "sleepycat": ("sleepycat", "sleepycat"),
    "postgresql": ("postgresql", "postgresql"),
    "osl": ("open", "open software"),
    "afl": ("academic", "academic free"),
    "upl": ("universal", "universal permissive"),
    "bsl": ("business", "business source"),
    "sspl": ("server", "server side public"),
    "epl-short": ("epl", "epl"),
    "edl-short": ("edl", "edl"),
    "eupl-short": ("eupl", "eupl"),
    "cddl-short": ("cddl", "cddl"),
    "cpl-short": ("cpl", "cpl"),
    "gfdl-short": ("gfdl", "(?:gnu )?gfdl"),
    "gfdl-fdl": ("fdl", "(?:gnu )?fdl"),
    "boost-short": ("bsl", "bsl 1 0"),
    "bsl-short": ("bsl", "bsl(?: 1 1)?"),
    "bsl-busl": ("busl", "busl"),
    "ofl-short": ("ofl", "(?:sil )?ofl"),
    "odbl-short": ("odbl", "odbl"),
    "odc-by-short": ("odc", "odc by"),
    "pddl-short": ("pddl", "pddl"),
    "ms-pl-short": ("ms", "ms pl"),
    "ms-rl-short": ("ms", "ms rl"),
    "ibm-short": ("ipl", "ipl"),
    "python-short": ("psf", "psf"),
    "osl-short": ("osl", "osl"),
    "afl-short": ("afl", "afl"),
    "upl-short": ("upl", "upl"),
    "sspl-short": ("sspl", "sspl"),
}

# Labels of further names of a license.
LABELS = {"lgpl-library": "lgpl", "gfdl-fdl": "gfdl", "bsl-busl": "bsl"}

# SPDX identifiers by label, as tags in source files hold them.
SPDX_IDS = {
    "agpl": "AGPL-1.0 AGPL-1.0-only AGPL-1.0-or-later AGPL-3.0 AGPL-3.0-only AGPL-3.0-or-later",
    "lgpl": "LGPL-2.0 LGPL-2.0-only LGPL-2.0-or-later LGPL-2.1 LGPL-2.1-only LGPL-2.1-or-later LGPL-3.0 LGPL-3.0-only LGPL-3.0-or-later LGPLLR",
    "gpl": "GPL-1.0 GPL-1.0-only GPL-1.0-or-later GPL-2.0 GPL-2.0-only GPL-2.0-or-later GPL-3.0 GPL-3.0-only GPL-3.0-or-later "
           "GPL-2.0-with-classpath-exception GPL-2.0-with-GCC-exception GPL-2.0-with-font-exception GPL-2.0-with-bison-exception GPL-3.0-with-GCC-exception",
    "apache": "Apache-1.0 Apache-1.1 Apache-2.0",
    "mit": "MIT MIT-0 MIT-CMU MIT-Modern-Variant MIT-advertising MIT-enna MIT-feh MIT-open-group MITNFA",
    "x11": "X11 X11-distribute-modifications-variant",
    "bsd-2": "BSD-2-Clause BSD-2-Clause-Patent BSD-2-Clause-Views BSD-2-Clause-FreeBSD BSD-2-Clause-NetBSD",
    "bsd-3": "BSD-3-Clause BSD-3-Clause-Clear BSD-3-Clause-LBNL BSD-3-Clause-Attribution BSD-3-Clause-Modification BSD-3-Clause-Open-MPI "
             "BSD-3-Clause-No-Nuclear-License BSD-3-Clause-No-Nuclear-License-2014 BSD-3-Clause-No-Nuclear-Warranty BSD-3-Clause-No-Military-License",
    "bsd-4": "BSD-4-Clause BSD-4-Clause-UC BSD-4-Clause-Shortened",
    "bsd": "BSD-1-Clause BSD-Protection BSD-Source-Code",
    "0bsd": "0BSD",
    "isc": "ISC",
    "mpl": "MPL-1.0 MPL-1.1 MPL-2.0 MPL-2.0-no-copyleft-exception",
    "epl": "EPL-1.0 EPL-2.0",
    "eupl": "EUPL-1.0 EUPL-1.1 EUPL-1.2",
    "cddl": "CDDL-1.0 CDDL-1.1",
    "cpl": "CPL-1.0",
    "cc0": "CC0-1.0",
    "cc-by": "CC-BY-1.0 CC-BY-2.0 CC-BY-2.5 CC-BY-3.0 CC-BY-4.0",
    "cc-by-sa": "CC-BY-SA-1.0 CC-BY-SA-2.0 CC-BY-SA-2.5 CC-BY-SA-3.0 CC-BY-SA-4.0",
    "cc-by-nd": "CC-BY-ND-1.0 CC-BY-ND-2.0 CC-BY-ND-2.5 CC-BY-ND-3.0 CC-BY-ND-4.0",
    "cc-by-nc": "CC-BY-NC-1.0 CC-BY-NC-2.0 CC-BY-NC-2.5 CC-BY-NC-3.0 CC-BY-NC-4.0",
    "cc-by-nc-sa": "CC-BY-NC-SA-1.0 CC-BY-NC-SA-2.0 CC-BY-NC-SA-2.5 CC-BY-NC-SA-3.0 CC-BY-NC-SA-4.0",
    "cc-by-nc-nd": "CC-BY-NC-ND-1.0 CC-BY-NC-ND-2.0 CC-BY-NC-ND-2.5 CC-BY-NC-ND-3.0 CC-BY-NC-ND-4.0",
    "gfdl": "GFDL-1.1 GFDL-1.1-only GFDL-1.1-or-later GFDL-1.2 GFDL-1.2-only GFDL-1.2-or-later GFDL-1.3 GFDL-1.3-only GFDL-1.3-or-later",
    "artistic": "Artistic-1.0 Artistic-1.0-cl8 Artistic-1.0-Perl Artistic-2.0",
    "zlib": "Zlib zlib-acknowledgement",
    "libpng": "Libpng libpng-2.0",
    "boost": "BSL-1.0",
    "unlicense": "Unlicense",
    "wtfpl": "WTFPL",
    "python": "Python-2.0 Python-2.0.1 PSF-2.0 CNRI-Python",
    "php": "PHP-3.0 PHP-3.01",
    "ruby": "Ruby",
    "openssl": "OpenSSL OpenSSL-standalone",
    "ofl": "OFL-1.0 OFL-1.0-RFN OFL-1.0-no-RFN OFL-1.1 OFL-1.1-RFN OFL-1.1-no-RFN",
    "odbl": "ODbL-1.0",
    "odc-by": "ODC-By-1.0",
    "pddl": "PDDL-1.0",
    "ms-pl": "MS-PL",
    "ms-rl": "MS-RL",
    "ibm": "IPL-1.0",
    "sleepycat": "Sleepycat",
    "postgresql": "PostgreSQL",
    "osl": "OSL-1.0 OSL-1.1 OSL-2.0 OSL-2.1 OSL-3.0",
    "afl": "AFL-1.1 AFL-1.2 AFL-2.0 AFL-2.1 AFL-3.0",
    "upl": "UPL-1.0",
    "bsl": "BUSL-1.1",
    "sspl": "SSPL-1.0",
}

# How a text names its license, strongest first: form, weight.
FORMS = (
    ("(?:licen[sc]ed|released|distributed|published|available|provided)(?: to you)? under (?:the )?(?:terms of )?(?:the )?(?:{0})(?: licen[sc]e)?(?: version)?(?: v?[0-9]+(?= ))*+", 0.9),
    ("(?:subject to|governed by|covered by|see) (?:the )?(?:terms of )?(?:the )?(?:{0}) licen[sc]e(?: version)?(?: v?[0-9]+(?= ))*+", 0.8),
    ("licen[sc]e (?:identifier |is )?(?:the )?(?:{0})(?: licen[sc]e)?(?: version)?(?: v?[0-9]+(?= ))*+", 0.7),
    ("(?:{0}) licen[sc]e(?: agreement)?(?: version)?(?: v?[0-9]+(?= ))*+", 0.6),
)

# Sentences that stand in the license texts themselves: label, keyword, expression.
CLAUSES = (
    ("mit", "hereby", "permission is hereby granted free of charge to any person obtaining a copy"),
    ("isc", "permission", "permission to use copy modify and or distribute this software for any purpose"),
    ("bsd", "redistribution", "redistribution and use in source and binary forms with or without modification are permitted"),
    ("gpl", "redistribute", "you can redistribute it and or modify it under the terms of the gnu general public license"),
    ("apache", "compliance", "you may not use this file except in compliance with the license"),
    ("unlicense", "unencumbered", "this is free and unencumbered software released into the public domain"),
    ("proprietary", "reserved", "all rights reserved"),
    ("public-domain", "domain", "(?:released|dedicated|placed) (?:in|in ?to|to) the public domain"),
)


MARK = "\x01"  # no word holds it


@dataclass(frozen=True)
class Rule:
    keyword: str
    pattern: str
    label: str
    weight: float


def default_rules() -> list[Rule]:
    """The clauses, every SPDX tag, and every name in every form, in order of priority."""
    rules = [Rule(f" {keyword} ", f" (?:{text})(?= )", label, 1.0) for label, keyword, text in CLAUSES]
    tags = [(re.sub("[^a-z0-9]+", " ", name.lower()), label) for label, names in SPDX_IDS.items() for name in names.split()]
    for name, label in sorted(tags, key=lambda tag: -len(tag[0])):  # the longer of two that start alike goes first
        rules.append(Rule(f" identifier {name} ", f" spdx license identifier {name}(?= )", label, 1.0))
    for form, weight in FORMS:
        for name, (keyword, text) in LICENSES.items():
            rules.append(Rule(f" {keyword}", f" {form.format(text)}(?= )", LABELS.get(name, name.removesuffix("-short")), weight))
    return rules


def _n_spaces(text: Column) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit(" "), F.lit("")))


def word_spans(text: Column, pattern: Column) -> Column:
    """First word and end word of every match in a ``word_text``, in order.

    Each match gets a mark as a word of its own before it, whose place less the earlier marks is the place
    of the match; so the time is linear in the text, however many matches there are.
    """
    hits = F.regexp_extract_all(text, pattern, F.lit(0))

    def placed(found: Column) -> Column:
        words = F.split(F.regexp_replace(text, pattern, F.lit(f" {MARK}$0")), " ", -1)
        marks = F.filter(F.transform(words, lambda word, i: F.when(word == MARK, i)), lambda i: i.isNotNull())
        firsts = F.transform(marks, lambda i, earlier: i - earlier - 1)
        return F.zip_with(found, firsts, lambda hit, first: F.struct(first.alias("first"), (first + _n_spaces(hit)).alias("end")))

    return let(hits, lambda found: F.when(F.size(found) > 0, placed(found)).otherwise(F.array().cast("array<struct<first:int,end:int>>")))


def _outermost(found: Column) -> Column:
    """Detections that lie inside none of an earlier rule.

    They are passed in order of their start, with those still open that a later one could lie in: of
    these, a longer one always has a later rule, so there are few.  The verdicts are gathered as a text of
    0 and 1, since an array would be copied element by element at every step.
    """
    ordered = F.array_sort(F.transform(found, lambda d: F.struct(
        d["first"].alias("first"), (-d["end"]).alias("inverse_end"), d["rank"].alias("rank"), d["label"].alias("label"), d["weight"].alias("weight"))))
    start = F.struct(F.array().cast("array<struct<end:int,rank:int>>").alias("open"), F.lit("").alias("kept"))

    def step(state: Column, d: Column) -> Column:
        end = -d["inverse_end"]
        inside = F.exists(state["open"], lambda o: (o["rank"] < d["rank"]) & (o["end"] >= end))
        still = F.filter(state["open"], lambda o: (o["end"] > d["first"]) & ((o["rank"] < d["rank"]) | (o["end"] > end)))
        return F.when(inside, F.struct(state["open"].alias("open"), F.concat(state["kept"], F.lit("0")).alias("kept"))).otherwise(
            F.struct(F.concat(still, F.array(F.struct(end.alias("end"), d["rank"].alias("rank")))).alias("open"), F.concat(state["kept"], F.lit("1")).alias("kept")))

    def chosen(rows: Column) -> Column:
        verdicts = F.split(F.aggregate(rows, start, step, lambda state: state["kept"]), "", -1)
        both = F.filter(F.arrays_zip(rows.alias("d"), verdicts.alias("kept")), lambda p: p["kept"] == "1")
        return F.transform(both, lambda p: F.struct(
            p["d"]["first"].alias("first"), (-p["d"]["inverse_end"]).alias("end"), p["d"]["label"].alias("label"), p["d"]["weight"].alias("weight"),
            p["d"]["rank"].alias("rank")))

    return let(ordered, chosen)


def detections(text: Column, rules: list[Rule]) -> Column:
    """Detections in a ``word_text`` that lie inside no detection of an earlier rule, by their start."""
    table = F.from_json(F.lit(json.dumps([asdict(r) | {"rank": i} for i, r in enumerate(rules)])),
                        "array<struct<keyword:string,pattern:string,label:string,weight:double,rank:int>>")
    gated = F.filter(table, lambda r: F.contains(text, r["keyword"]))
    found = F.flatten(F.transform(gated, lambda r: F.transform(
        word_spans(text, r["pattern"]),
        lambda s: F.struct(s["first"].alias("first"), s["end"].alias("end"), r["label"].alias("label"), r["weight"].alias("weight"), r["rank"].alias("rank")))))
    return _outermost(found)


def scan_licenses(docs: DataFrame, rules: list[Rule] | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: plain mentions, labels, and the detections behind the labels.

    ``n_base`` counts the plain phrases, ``first_word`` and ``last_word`` are the smallest and
    largest word where one starts (null without any), ``score`` is the greatest weight found.  A null
    text is empty and has no labels.  Repeated rows are scanned each for itself; other columns are
    ignored.
    """
    rows = docs.select(F.col(id_col), word_text(F.col(text_col)).alias("t"))
    plain_text = f" (?:{'|'.join(PHRASES)})(?= )"
    phrase = F.lit(plain_text)
    empty = F.array().cast("array<struct<first:int,end:int,label:string,weight:double,rank:int>>")
    # Every default rule has one of these words, so most texts are passed over at once.
    hint = F.lit(True) if rules is not None else F.col("t").rlike(" (?:licen[sc]e|spdx|released|distributed|published|available|provided|dedicated|placed|hereby|redistribut|reserved|permission)")
    plain = F.col("t").rlike(plain_text)
    rows = rows.select(
        id_col, (_n_spaces(F.col("t")) - 1).cast("long").alias("n_words"),
        F.when(plain, word_spans(F.col("t"), phrase)).otherwise(F.array().cast("array<struct<first:int,end:int>>")).alias("spans"),
        F.when(plain, F.array_sort(F.array_distinct(F.regexp_extract_all("t", phrase, F.lit(0))))).otherwise(F.array().cast("array<string>")).alias("phrases"),
        F.when(hint, detections(F.col("t"), rules if rules is not None else default_rules())).otherwise(empty).alias("detections"),
    )
    names = F.create_map(*[F.lit(x) for text, label in PHRASES.items() for x in (f" {text}", label)])
    base = F.array_sort(F.array_distinct(F.transform("phrases", lambda p: names[p])))
    starts = F.transform("spans", lambda s: s["first"])
    both = F.array_sort(F.array_union(base, F.transform("detections", lambda d: d["label"])))
    weight = F.coalesce(F.array_max(F.transform("detections", lambda d: d["weight"])), F.lit(0.0))
    return rows.select(
        id_col, "n_words", F.size("spans").cast("long").alias("n_base"), F.array_min(starts).cast("long").alias("first_word"),
        F.array_max(starts).cast("long").alias("last_word"), F.array_join(base, ",").alias("base_labels"), F.array_join(both, ",").alias("labels"),
        F.greatest(weight, F.when(F.size("spans") > 0, 0.5).otherwise(0.0)).alias("score"), "detections",
    )
