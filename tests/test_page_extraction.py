"""Page extraction on hand-written pages and a render-then-extract round trip.

Every page, name and id below is made up for the test.
"""

from __future__ import annotations

import datetime as dt
import html as htmllib

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from squadlake.functions import htmlrows
from squadlake.functions.htmlrows import read_rows
from squadlake.operators import extract as X
from squadlake.sources.tables import PAGES_SCHEMA

HOST = "https://www.squadarchive.example"
PLACEHOLDER = "data:image/gif;base64,R0lGODlhAQABAAAAACw="


def player_row(cls, shirt, name, short, role, born, height, foot, joined, contract, value, flags=(("Italy", "f/it.png"),),
               pid="123", picture="p.jpg", notes=()):
    """Render one player row in the site's layout; ``None`` leaves a cell empty."""
    flag_html = "".join(f'<img alt="{t}" class="flaggenrahmen" src="{s}" title="{t}"/>' for t, s in flags)
    pic = f'<img class="bilderrahmen-fixed lazy" data-src="real.jpg" src="{picture}" title="x"/>' if picture else ""
    link = f'<a class="spielprofil_tooltip" href="/x/profil/spieler/{pid}" id="{pid}" title="t">{name}</a>' if pid else name
    short_link = f'<a class="spielprofil_tooltip" href="#" id="{pid}">{short}</a>' if pid else short
    note_html = "".join(f'<span class="note">{n}</span>' for n in notes)
    cell = lambda v: f'<td class="c">{v if v is not None else ""}</td>'
    return (
        f'<tr class="{cls}"><td class="num"><div>{shirt}</div></td>'
        f'<td><table class="inline-table"><tr><td rowspan="2"><a href="#">{pic}</a></td>'
        f"<td><div>{link}</div><div>{short_link}{note_html}</div></td></tr>"
        f"<tr><td>{role}</td></tr></table></td>"
        f"{cell(born)}<td>{flag_html}</td>{cell(height)}{cell(foot)}{cell(joined)}"
        f'<td><a class="vereinprofil_tooltip" href="/club/startseite/verein/9" id="9"><img src="c.png" title="Fee: €1.00m"/></a></td>'
        f'{cell(contract)}<td class="r">{value}<span title="Previous value: €2.00m"></span></td></tr>'
    )


def page(*rows, before=""):
    return (
        "<!DOCTYPE html><html><head><title>t</title><script>var x = '<tr class=\"odd\">';</script></head><body>"
        f'{before}<div class="box responsive-table"><table class="items"><thead><tr><th>#</th></tr></thead><tbody>'
        + "".join(rows)
        + "</tbody></table></div>"
        '<div class="responsive-table"><table><tr class="odd"><td>ignored</td></tr></table></div></body></html>'
    )


def test_tokens_attributes_and_order():
    rows = [
        player_row("odd", 1, "Ann O&#39;Neil", "A. O&#39;Neil", "Goalkeeper", "Jan 01, 1995 (28)", "1,93 m", "right",
                   "Jul 9, 2012", "Jun 30, 2022", "€2.50m", pid="111"),
        player_row("even", 2, "Bo&nbsp;Li&amp;Co", "B. Li", "N/A", "- (31)", "-", "N/A", "-", "-", "€500Th.",
                   flags=(("Spain", "f/es.png"), ("Italy", "f/it.png")), pid="222", picture=PLACEHOLDER),
        player_row("odd", 3, "Cy", "C.", "Centre-Back", "Feb 2, 1990 (33)", None, "left", "-", "-", "-", pid=None),
    ]
    has_table, got = read_rows(page(*rows))
    assert has_table
    # even rows first, then odd rows, each in document order
    assert [r.row_class for r in got] == ["even", "odd", "odd"]
    assert got[0].tokens == ["2", "Bo Li&Co", "B. Li", "N/A", "- (31)", "-", "N/A", "-", "-", "€500Th."]
    assert got[0].flag_titles == ["Spain", "Italy"]
    assert got[0].picture_src == PLACEHOLDER
    assert got[1].tokens[1] == "Ann O'Neil"
    assert got[1].profile_id == "111" and got[1].picture_src == "p.jpg"
    # an empty height cell drops a token
    assert len(got[2].tokens) == 9 and got[2].profile_id is None


def test_first_table_only_and_no_table():
    staff = '<div class="responsive-table"><table><tr class="even"><td>Coach</td><td>Jo</td></tr></table></div>'
    has_table, got = read_rows(page(player_row("odd", 1, "A", "A.", "Goalkeeper", "-", "-", "-", "-", "-", "-"), before=staff))
    assert has_table and len(got) == 1 and got[0].tokens == ["Coach", "Jo"]
    assert read_rows("<html><body><p>We are updating this squad.</p></body></html>") == (False, [])
    # class tokens are matched whole and case-sensitively
    assert read_rows('<div class="responsive-tables"><table><tr class="odd"><td>x</td></tr></table></div>')[0] is False
    assert read_rows('<div class="responsive-table"><table><tr class="Odd"><td>x</td></tr></table></div>') == (True, [])


def test_unclosed_rows_close_each_other():
    html = '<div class="responsive-table"><table><tr class="odd"><td>a</td><tr class="even"><td>b</td></table></div>'
    _, got = read_rows(html)
    assert [(r.row_class, r.tokens) for r in got] == [("even", ["b"]), ("odd", ["a"])]


def test_first_elements_count_even_without_the_attribute():
    cells = (
        '<td><a>no address</a><a href="/second">x</a></td>'
        '<td><a class="spielprofil_tooltip">A</a><a class="spielprofil_tooltip" id="7">B</a></td>'
        '<td><img class="bilderrahmen-fixed"><img class="bilderrahmen-fixed" src="p.png"></td>'
    )
    row = read_rows(f'<div class="responsive-table"><table><tr class="odd">{cells}</tr></table></div>')[1][0]
    assert (row.first_link, row.profile_id, row.picture_src) == (None, None, None)


def test_stray_angle_bracket_does_not_divide_a_text():
    row = read_rows('<div class="responsive-table"><tr class="odd"><td>A < B &amp; C</td><td>x<!-- n -->y</td></tr></div>')[1][0]
    assert row.tokens == ["A < B & C", "x", "y"]


def _pages_df(spark, rows):
    return spark.createDataFrame(rows, PAGES_SCHEMA)


def test_roster_extract_latest_fetch_and_rejects(spark):
    url = f"{HOST}/club-a/kader/verein/1/saison_id/2020/plus/1"
    bad = f"{HOST}/club-b/kader/verein/2/saison_id/2020/plus/1"
    t0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    old = page(player_row("odd", 1, "Old Name", "O.", "Goalkeeper", "Jan 01, 1995 (28)", "1,90 m", "right", "-", "-", "€1.00m", pid="5"))
    new = page(
        player_row("odd", 1, "New Name", "N.", "Goalkeeper", "Jan 01, 1995 (28)", "1,8 m", "right", "Jul 9, 2012",
                   "Jun 30, 2022", "€75Th.", pid="5", notes=("On loan",)),
        player_row("even", 2, "Short", "S.", "Goalkeeper", "-", None, "-", "-", "-", "-", pid="6"),
        player_row("odd", 3, "No Pic", "P.", "Goalkeeper", "-", "-", "-", "-", "-", "-", pid="7", picture=None),
    )
    pages = _pages_df(spark, [
        (url, "serie-a", 200, old, t0),
        (url, "serie-a", 200, new, t0 + dt.timedelta(days=1)),
        (url, "serie-a", 503, None, t0 + dt.timedelta(days=2)),
        (bad, "serie-a", 404, "<html>missing</html>", t0),
        (bad, "serie-a", 200, "   ", t0 + dt.timedelta(days=1)),
    ])
    latest = X.latest_parsed(X.parse_pages(pages))
    records = X.roster_extract(latest, dt.date(2027, 1, 9)).collect()
    assert len(records) == 1
    r = records[0]
    assert (r["name"], r["team"], r["season"], r["height"], r["market_value"]) == ("New Name", "club-a", 2020, 180, 0.075)
    assert r["joined"] == dt.date(2012, 7, 9) and r["player_transfermarkt_id"] == 5 and r["league"] == "serie-a"
    rejects = {(x["url"], x["row_pos"], x["reason"]) for x in X.roster_rejects(pages, latest).collect()}
    assert rejects == {(url, 0, "short_row"), (url, 2, "no_picture"), (bad, None, "empty_body")}


def test_render_then_extract_round_trip(spark, sf001):
    """Parsed landed rows rendered back to pages come out of extraction unchanged."""
    from squadlake.sources import tables

    src = (
        tables.squad_rows(spark, sf001)
        .where((F.size("tokens") == 10) & F.col("profile_id").isNotNull() & F.col("picture_src").isNotNull())
        .dropDuplicates(["page_url", "row_pos"])
        .collect()
    )
    by_url: dict[str, list] = {}
    for r in src:
        by_url.setdefault(r["page_url"], []).append(r)
    esc = htmllib.escape
    pages = []
    for u, rs in by_url.items():
        rows = []
        for r in sorted(rs, key=lambda x: x["row_pos"]):
            t = [esc(x) for x in r["tokens"]]
            flags = tuple((esc(a), esc(b)) for a, b in zip(r["flag_titles"], r["flag_srcs"]))
            rows.append(player_row("even", *t, flags=flags, pid=esc(r["profile_id"]), picture=esc(r["picture_src"])))
        pages.append((u, "serie-a", 200, page(*rows), dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)))
    parsed = X.parse_pages(_pages_df(spark, pages))
    got = {(r["url"], tuple(r["tokens"]), r["profile_id"], r["picture_src"]) for r in X.data_rows(parsed).collect()}
    want = {(r["page_url"], tuple(r["tokens"]), r["profile_id"], r["picture_src"]) for r in src}
    assert got == want


def _latest_usable(rows):
    latest = {}
    for r in rows:
        if r["status"] == 200 and r["html"] is not None and r["html"].strip():
            if r["url"] not in latest or r["fetched_on"] > latest[r["url"]]["fetched_on"]:
                latest[r["url"]] = r
    return latest


def test_team_links_and_crawl_gaps_match_brute_force(spark, sf01):
    from squadlake.plans import jobs
    from squadlake.sources import tables

    league_rows = tables.league_pages(spark, sf01).collect()
    want_links = set()
    for url, r in _latest_usable(league_rows).items():
        _, rows = read_rows(r["html"])
        for row in rows:
            if row.first_link:
                squad = HOST + row.first_link.replace("startseite", "kader") + "/plus/1"
                parts = squad.split("/")
                want_links.add((url, url.split("/")[3], squad, parts[3], int(parts[-3])))
    got_links = {tuple(r) for r in jobs.team_links(spark, sf01).collect()}
    assert got_links == want_links

    squad_ok = set(_latest_usable(tables.squad_pages(spark, sf01).collect()))
    league_ok = {u.split("&page=")[0] for u in _latest_usable(league_rows)}
    frontier = {(r["url"], r["season"], r["league"]) for r in jobs.season_frontier(spark, sf01).collect()}
    want = {("league", u, s, lg) for u, s, lg in frontier if u not in league_ok}
    want |= {("squad", sq, season, lg) for _, lg, sq, _, season in want_links if season >= 2016 and sq not in squad_ok}
    got = {tuple(r) for r in jobs.crawl_gaps(spark, sf01).collect()}
    assert got == want


def test_pages_are_parsed_a_few_at_a_time():
    page = '<div class="responsive-table"><table><tr class="odd"><td>1</td></tr></table></div>'
    n = 3 * X.PAGES_AT_ONCE + 1
    columns = {"url": ["u"] * n, "fetched_on": [None] * n, "league": ["l"] * n, "html": [page] * n}
    parsed = list(X._parse_batches(iter([pa.RecordBatch.from_pydict(columns)])))
    assert max(b.num_rows for b in parsed) == 2 * X.PAGES_AT_ONCE
    assert sum(b.num_rows for b in parsed) == 2 * n


@pytest.mark.parametrize(
    "odd",
    [
        '<img class="flaggenrahmen" title="a > b &amp; c" src=x.png>',
        "<!-- <td>no</td> -->after",
        "<script>if (a > b) '<td>'</script>after",
        "a < b &amp; c",
        '<A CLASS="spielprofil_tooltip" ID="7">x</A>',
        '<a class="spielprofil_tooltip" id>x</a>',
        '<a class="spielprofil_tooltip" id="7>x</a>',
        "<textarea><tr></textarea>",
        "</ td><td>x",
    ],
)
def test_odd_markup_is_read_as_the_standard_parser_reads_it(odd):
    """The markup is made up, some of it broken on purpose."""
    html = f'<div class="responsive-table"><table><tr class="odd"><td>1</td>{odd}</tr><tr class="even"><td>2</td></tr></table></div>'
    parser = htmlrows._RowReader()
    parser.feed(html)
    parser.finish()
    has_table, rows = read_rows(html)
    assert has_table and sorted(map(repr, rows)) == sorted(map(repr, parser.rows))
