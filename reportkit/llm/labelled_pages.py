"""Labelled web pages that the page model learns from, put together from parts.

Elements with ``data-main`` are main text (``yes``) or beside it (``no``), as is all within
them that doesn't say otherwise. Elements without a label around them hold both kinds.
All texts were written for this purpose.
"""

from __future__ import annotations

import re

PAGES = 330  # each wrapper meets each number of paragraphs
OPENING = re.compile(r"<([a-z]\w*)>")

ARTICLES = (
    """<h1>Bridge reopens</h1><p>The old bridge opened again on Monday after two years of work, and the first trams
    crossed it at noon.</p><p>It took long.</p><h2>Costs</h2><ul><li>Steel for the northern span</li><li>Paint</li></ul>
    <blockquote>We are glad that it holds.</blockquote>""",
    """<h1>Growing beans</h1><p>Beans like warm soil, so wait until the nights stay mild before you put them into the
    ground.</p><p>Water them well.</p><table><tr><th>Month</th><th>Work</th></tr><tr><td>May</td><td>Sow</td></tr></table>
    <p>More in <a href="/p">Peas in pots</a>.</p>""",
    """<h1>A walk</h1><p>We set out before sunrise with bread, cheese and a map
    that turned out to be older than the road.</p><p>Nobody spoke.</p><figure><figcaption>The valley</figcaption></figure>
    <p>At noon the fog lifted and the whole valley lay below us, green and quiet.</p><pre>km 12</pre>""",
    """<h2>How to mend a kettle</h2><ol><li>Unplug it and let it cool down for at least half an hour before you open it.
    </li><li>Look for lime.</li></ol><h3>Words</h3><dl><dt>Lime</dt><dd>What hard water leaves behind.</dd></dl><hr>
    <div>Good luck with it, and write down which screws belong to which side of the lid.</div>""",
    """<section><h2>Tides</h2><p>The sea comes and goes twice a day, pulled by the moon and held back by the shape of the
    coast.</p></section><section><h2>Sources</h2><ul><li><a href="/t">Tables of high water for the northern ports</a></li>
    </ul></section>""",
    """<p>Rain is expected in the south from Tuesday on, with strong winds along the coast and snow above the tree line.
    </p><p>Drive slowly.</p>""",
)

# Articles go on for several paragraphs like these.
PARAGRAPHS = (
    """<p>The work began in spring, when the ground was still too wet for the heavy machines. Nobody had expected that the
    old drawings would be wrong, and so the first weeks went into measuring everything again.</p>""",
    """<p>By summer the team had grown to thirty people, most of them from the villages nearby.</p>""",
    "<ul><li>Gravel</li><li>Two pumps</li><li>A boat with a flat bottom</li></ul>",
    """<p>What remains is the question of who will look after it all. The council has money for two years; after that,
    as one member put it, the matter lies with those who use it every day and with the weather.</p>""",
)

# Pages that are nothing but text.
PLAIN_TEXTS = (
    "Dear readers, this letter comes late because the printer broke down twice.<br><br>It won't happen again.",
    "Minutes of the meeting on Friday: the fence will be painted green, and the gate stays open until nine.",
    "The water is off until noon.",
)

# What main text lies in: by element, by name, or in nothing that tells.
WRAPPERS = (
    '<article data-main="yes">{}</article>',
    '<div data-main="yes">{}</div>',
    '<main role="main"><article class="post article story" data-main="yes">{}</article></main>',
    '<div id="content" class="content main" data-main="yes">{}</div>',
    '<div class="wrapper"><div class="row"><div data-main="yes">{}</div></div></div>',
    '<main data-main="yes">{}</main>',
    '<div id="page"><div class="entry text body" data-main="yes">{}</div></div>',
    '<table><tr><td data-main="yes">{}</td></tr></table>',
    '<section data-main="yes">{}</section>',
    '<article data-main="yes"><header><h1>From our own hiker</h1><p>Part two</p></header>{}</article>',
)

# What stands beside main text: elements made for it, and names that sites give to others.
BESIDE_TAGS = ("nav", "header", "footer", "aside", "form", "nav", "footer", "aside")
BESIDE_NAMES = (
    "ad ads adbox advert advertisement alert author banner bio breadcrumb breadcrumbs byline comment comments consent "
    "cookie cookies copyright disclaimer discussion feedback footer gdpr header legal links login masthead menu meta modal "
    "more nav navbar navigation newsletter notice pager pagination popular popup promo promotion rating related "
    "recommended replies respond reviews search share sharing sidebar signup social sponsor sponsored subscribe tags "
    "teaser toolbar topbar trending widget"
).split()
BESIDE_ELEMENTS = ("div", "section", "div", "div", "aside")
BESIDE_TEXTS = (
    '<ul><li><a href="/a">World</a></li><li><a href="/b">Sport</a></li><li><a href="/c">About us</a></li></ul>',
    "<p>This site stores data to remember your settings, and by staying here you agree to that and to our terms.</p>",
    "All rights reserved.",
    '<h1><a href="/">Garden letters</a></h1>',
    "<h2>Garden letters</h2><p>For people with muddy boots</p>",
    """<h3>Readers say</h3><div><p>I crossed it on the first day and it was wonderful to see the river from there again.
    </p></div><div><p>Finally!</p></div>""",
    "Buy two lamps for the price of one this week, and get a third one for your friends and neighbours.",
    '<h4>Read next</h4><p><a href="/3">Small harvests and other stories from the garden behind the house</a></p>',
)

# Some of it has neither.
UNNAMED_BESIDE = (
    '<table data-main="no"><tr><td><a href="/a">Start</a></td><td><a href="/b">Letters</a></td></tr></table>',
    '<p data-main="no"><a href="/a">Start</a> | <a href="/b">Letters</a></p>',
)


def labelled_pages() -> list[str]:
    """Every kind of wrapper and article among changing surroundings, each name in many of them."""
    pages = []
    for k in range(PAGES):
        named = ['<{0} class="{1}" data-main="no">{2}</{0}>'.format(
            BESIDE_ELEMENTS[(k + j) % len(BESIDE_ELEMENTS)], BESIDE_NAMES[(k + 7 * j) % len(BESIDE_NAMES)], BESIDE_TEXTS[(k + j) % len(BESIDE_TEXTS)]) for j in range(4)]
        tagged = ['<{0} data-main="no">{1}</{0}>'.format(
            BESIDE_TAGS[(k + 3 * j) % len(BESIDE_TAGS)], BESIDE_TEXTS[(k // 2 + j) % len(BESIDE_TEXTS)]) for j in range(3)]
        article = ARTICLES[k % len(ARTICLES)] + "".join(PARAGRAPHS[j % len(PARAGRAPHS)] for j in range(k % 11))
        if k % 5 == 3:  # no wrapper: the article's own elements lie among the others
            main = OPENING.sub(r'<\1 data-main="yes">', article)
        else:
            within = named.pop() if k % 5 == 0 else ""  # an advert or a row of buttons in the article
            main = WRAPPERS[k % len(WRAPPERS)].format(article + within)
        top = tagged[0] if k % 4 else UNNAMED_BESIDE[k // 4 % len(UNNAMED_BESIDE)]
        pages.append(f'<body>{top}{named[0]}{main}{"".join(named[1:] + tagged[1:])}</body>')
    return pages + [f'<body data-main="yes">{text}</body>' for text in PLAIN_TEXTS]
