"""Page text, URL rules and licence scans on small rows; all pages and texts are made up."""

import random

import pytest

from insolelab.llm import licence_scan, text_density, url_rules
from insolelab.llm.url_rules import Rule

MENU = "<nav><ul><li><a href='/a'>Home</a><li><a href='/b'>News</a></ul></nav>"
ARTICLE = "<h1>Title</h1><p>One &amp; two,\n three.<p>Four <b>five</b><br>six.</p><p>Ok.</p><ul><li>seven<li>eight</ul>"
TEXT = "Title\n\nOne & two, three.\n\nFour five six.\n\nOk.\n\nseven\n\neight"


@pytest.mark.parametrize("html", [
    f"<html><head><title>T</title><style>p{{}}</style></head><body>{MENU}<article>{ARTICLE}</article><footer>Imprint</footer></body></html>",
    f"<body><div class='top-menu'><a href=x>a</a></div><div id=story>{ARTICLE}</div><div class='comments'><p>{'Great! ' * 90}</p></div>",
    f"<body><main class='with-sidebar'>{ARTICLE}<aside>More</aside><form><p>Mail?</p></form></main><script>'</p>'</script>",
    f"<body><div class=\"cookie-notice\"><p>{'We use cookies. ' * 40}</p></div><section><div>{ARTICLE}</div></section>",
    f"<BODY><!-- <p>no</p> --><header><h2>Site</h2></header><article><header><h1>Title</h1></header>{ARTICLE[14:]}</article>",
    f"<body><form id=aspnetForm>{MENU}<div>{ARTICLE}</div><div class='comments'><p>Great!</p></div></form></body>",
    f"<body>{MENU}<div class='has-sidebar'><div>{ARTICLE}</div></div><p class=cookies>{'We use cookies. ' * 40}</p></body>",
    f"<body>{MENU}<div class='sidebar-layout'><article>{ARTICLE}</article><div class=sidebar>More</div></div>Imprint</body>",
    f"<body><div class='page search'><main>{ARTICLE}</main></div><footer>{'Imprint ' * 90}</footer></body>",
])
def test_main_text(html):
    assert text_density.main_text(html) == TEXT


@pytest.mark.parametrize("html,text", [("", ""), ("plain", "plain"), ("<p", ""), ("a < b", "a < b"), ("<p>x</div></p>y", "x\n\ny"),
                                       (MENU, ""), ("<div>" * 5000 + "deep", "deep")])
def test_odd_pages(html, text):
    assert text_density.main_text(html) == text


def test_pages_with_nulls(spark):
    rows = spark.createDataFrame([(1, None, None, "x"), (1, "u", "<p>a", "x"), (None, "u", "<p>a", "x")],
                                 "page_id long, url string, html string, text string")
    found = sorted(map(tuple, text_density.extract_pages(rows).collect()), key=str)
    assert found == [(1, "u", "a", 1), (1, None, "", 0), (None, "u", "a", 1)]
    assert text_density.extract_pages(rows.where("false")).count() == 0


def plain_rule(rules, host, path):
    """The fitting rule with most host labels, then the longest path; block before allow."""
    fits = [r for r in rules if (host == r.host or host.endswith("." + r.host)) and path.startswith(r.path)]
    return max(fits, key=lambda r: (r.host.count("."), len(r.path), r.verdict == "block"), default=None)


def test_trie_finds_the_longest_rule():
    pick = random.Random(5)
    hosts = ["com", "a.com", "b.a.com", "net", "x.net", "ba.com"]
    paths = ["/", "/en/", "/en/x", "/e", "", "/en/x/y/", "//"]
    for _ in range(300):
        rules = [Rule(pick.choice(["allow", "block"]), pick.choice(hosts), pick.choice(paths)) for _ in range(6)]
        host, path = pick.choice(["", "www."]) + pick.choice(hosts), pick.choice(paths) + pick.choice(["", "x", "/", "/x/y"])
        assert url_rules.RuleTrie(rules).find(host, path) == plain_rule(rules, host, path), (rules, host, path)


def test_urls(spark):
    rules = [Rule("allow", "com"), Rule("block", "example.com", "/en/")]
    urls = {"http://WWW.Example.com/en/x?q=/": ("www.example.com", "/en/x", "example.com/en/", "block"),
            "https://example.com/English#a": ("example.com", "/English", "com/", "allow"), "x.com/en/": ("", "", None, "deny"),
            "a://b.org": ("b.org", "", None, "deny"), "a://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
            None: ("", "", None, "deny")}
    pages = spark.createDataFrame([(k, u, "x") for k, u in enumerate(urls)], "page_id long, url string, host string")
    found = {r.page_id: tuple(r)[1:] for r in url_rules.judge_urls(spark, pages, rules, "deny").collect()}
    assert [found[k] for k in range(len(urls))] == list(urls.values())
    assert url_rules.judge_urls(spark, pages.where("false"), rules).count() == 0


def test_licences(spark):
    grant, condition = (licence_scan.SENTENCES[k][0] for k in ("mit-grant", "mit-condition"))
    wrapped = grant.replace(" ", "\n", 20)
    texts = {
        "Some words.\nReleased under the MIT License.": ["MIT"],
        f"MIT License\n\n{wrapped}\n\n{condition}\nAll rights reserved.": ["MIT", "All rights reserved"],
        "no full stop\nlicensed under CC by-nc 4.0": ["CC-BY-NC-4.0"],
        "This work is licensed under the GNU General Public License, version 3. Licensed under CC BY 4.0.": ["GPL-3.0", "CC-BY-4.0"],
        "We like the MIT License. It is short.": [],
        f"{wrapped}\n\n{condition}\n\nLicensed under CC BY 4.0\nMore text follows": ["MIT", "CC-BY-4.0"],
        grant: [], "": [], None: [], "x. " * 5000: [],
    }
    docs = spark.createDataFrame([(k, t, "x") for k, t in enumerate(texts)], "doc_id long, text string, licences string")
    found = {r.doc_id: r.licences for r in licence_scan.scan_licences(docs).collect()}
    assert [found[k] for k in range(len(texts))] == list(texts.values())
    assert licence_scan.scan_licences(docs.where("false")).count() == 0


def test_every_known_sentence_is_found_in_its_own_text(spark):
    known = [(name, s) for name, sentences in licence_scan.SENTENCES.items() for s in sentences]
    docs = spark.createDataFrame([(k, s) for k, (_, s) in enumerate(known)], "doc_id long, text string")
    found = {r.doc_id: r.sentences for r in licence_scan.scan_licences(docs).collect()}
    assert [found[k] for k in range(len(known))] == [[name] for name, _ in known]


@pytest.mark.parametrize("version", [2, 3])
def test_licence_notices_of_several_parts(spark, version):
    notice = ("This program is free software{} you can redistribute it and/or modify\nit under the terms of the GNU General "
              "Public License as published by\nthe Free Software Foundation{} either version {} of the License, or\n"
              "(at your option) any later version.")
    docs = spark.createDataFrame([(k, notice.format(a, b, version)) for k, (a, b) in enumerate([";;", ":,", ";,"])],
                                 "doc_id long, text string")
    assert [r.licences for r in licence_scan.scan_licences(docs).collect()] == [[f"GPL-{version}.0-or-later"]] * 3


def test_licence_texts_and_notices(spark):
    """Openings and notices as they stand in files, wrapped and with made-up owners."""
    redistribution = " ".join(licence_scan.SENTENCES["bsd-grant"])
    source, binary = (licence_scan.SENTENCES[k][0] for k in ("bsd-source", "bsd-binary"))
    names = licence_scan.SENTENCES["bsd-names"][0]
    bsd = f"Copyright (c) 2001, A. Owner. All rights reserved.\n\n{redistribution}\n\n1. {source}\n\n2. {binary}\n"
    verbatim = "Everyone is permitted to copy and distribute verbatim copies\n of this license document, but changing it is not allowed.\n"
    later = ("This {} is free software{} you can redistribute it and/or\n modify it under the terms of the GNU {} Public License\n as "
             "published by the Free Software Foundation{} either version {} of the License,\n or (at your option) any later version.\n")
    texts = {
        f"BSD 3-Clause License\n\n{bsd}\n3. {names}": ["BSD-3-Clause"],
        f"{bsd}\n3. {names}": ["BSD-3-Clause"],
        f"BSD 2-Clause License\n\n{bsd}": ["BSD-2-Clause"],
        bsd: ["BSD"],
        f"   GNU GENERAL PUBLIC LICENSE\n   Version 3, 29 June 2007\n\n {verbatim}\n Terms.\n\n{later.format('program', ':', 'General', ',', 3)}": ["GPL-3.0"],
        f"GNU LESSER GENERAL PUBLIC LICENSE\n Version 2.1, February 1999\n\n{verbatim}": ["LGPL-2.1"],
        later.format("library", ";", "Lesser General", ";", "2.1"): ["LGPL-2.1-or-later"],
        later.format("program", ":", "Affero General", ",", 3): ["AGPL-3.0-or-later"],
        "This program is free software; you can redistribute it and/or modify\nit under the terms of the GNU General Public License "
        "version 2 as\npublished by the Free Software Foundation.": ["GPL-2.0"],
        "   Apache License\n   Version 2.0, January 2004\n   http://www.apache.org/licenses/\n\n   TERMS AND CONDITIONS": ["Apache-2.0"],
        "This Source Code Form is subject to the terms of the Mozilla Public\nLicense, v. 2.0. If a copy of the MPL was not distributed "
        "with this\nfile, You can obtain one at https://mozilla.org/MPL/2.0/.": ["MPL-2.0"],
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.": ["CC-BY-SA-4.0"],
        "This is free and unencumbered software released into the public domain.\n\nAnyone is free": ["Unlicense"],
        "ISC License\n\n" + licence_scan.SENTENCES["isc"][1]: ["ISC"],
    }
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.licences for r in licence_scan.scan_licences(docs).collect()}
    assert [found[k] for k in range(len(texts))] == list(texts.values())


def test_every_licence_is_named_by_each_of_its_rules(spark):
    texts = ["\n\n".join(licence_scan.SENTENCES[s][0] for s in sentences) for _, sentences in licence_scan.RULES]
    found = licence_scan.scan_licences(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r.doc_id: r.licences for r in found} == {k: [name] for k, (name, _) in enumerate(licence_scan.RULES)}


def test_text_beside_the_article_element_is_kept():
    words = "word " * 60
    body = f"<p>Body {words}</p>" * 12
    side = "<div><a href=a>Other news</a> <a href=b>More</a></div>"
    page = f"<body><div><h1>The headline</h1><p>Lead {words}</p><article>{body}</article>{side}</div></body>"
    assert [t.split()[0] for t in text_density.main_text(page).split("\n\n")] == ["The", "Lead", *["Body"] * 12]
    page = f"<body><div><article><h2>First</h2>{body}</article></div><div><article><h2>Second</h2>{body}</article></div>{side}</body>"
    assert [t.split()[0] for t in text_density.main_text(page).split("\n\n")] == ["First", *["Body"] * 12, "Second", *["Body"] * 12]
