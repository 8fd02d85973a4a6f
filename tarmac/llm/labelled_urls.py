"""A small table of labelled URLs from which the URL model is trained by default.

All addresses are made up, on domains reserved for examples. Unwanted ones stand
for advertising and tracking, gambling, pills, adult content, link farms and
malware; wanted ones for ordinary sites with their usual paths.
"""

UNWANTED = """
http://ads.example.com/banner/120.html
https://ads.example.net/click?id=7
http://adserver.example.org/serve/41
https://ad-server.example.com/en/popup/3
http://track-clicks.example.net/pixel/1.gif
https://tracker.example.com/track/9
http://m.ad-network.example.org/en/15
https://www.ads-network.example.net/fr/ads/2
http://clicktrack.example.com/redirect/77
https://popup-ads.example.org/de/40
http://casino.example.com/play/1
https://online-casino.example.net/en/bonus/8
http://www.casino-jackpot.example.org/slots/3
https://m.winbig-casino.example.com/fr/12
http://win-money.example.net/en/31
https://poker-win.example.com/free-chips/2
http://sports-bets.example.org/en/odds/19
https://www.bets-online.example.com/de/200
http://freebets.example.net/es/bonus/6
https://free-spins.example.org/en/90.html
http://betting-tips.example.com/win/5
https://free-money.example.net/en/11/
http://pills.example.com/buy/21
https://www.cheap-meds.example.org/en/order/4
http://buy-pills.example.net/viagra/1
https://blog.diet-pills.example.com/en/66.html
http://pharmacy-cheap.example.org/cialis/3
https://cheap-drugs.example.net/de/71
http://cheap-replica.example.com/watches/10
https://m.cheap-loans.example.org/es/52
http://adult.example.com/video/18
https://www.adult-video.example.net/en/64
http://blog.adult-cams.example.org/live/2
https://xxx-movies.example.com/fr/33
http://hot-xxx.example.net/en/25.html
https://adult-dating.example.org/de/81/
http://porn.example.com/free/9
https://sex-cams.example.net/en/13
http://spam.example.com/en/1
https://www.spam-links.example.org/en/87
http://link-farm.example.net/seo/44
https://seo-farm.example.com/backlinks/6
http://m.content-farm.example.org/en/502
https://spammy.example.net/de/39.html
http://www.pills-online.example.org/en/12
https://sleeping-pills.example.com/fr/308
http://blog.pills-discount.example.net/de/5.html
https://vegas-casino.example.org/en/140
http://m.casino-games.example.com/es/22
https://ads-server.example.com/en/604
http://www.ads-media.example.org/de/91
https://betting-odds.example.net/en/73/
http://spamblog.example.com/en/7
https://www.spam-pages.example.org/fr/61
https://blog.spam-site.example.net/en/210
http://free-download.example.com/crack/keygen.exe
https://crack-serials.example.org/warez/5
http://virus-alert.example.net/scan/now.exe
https://get-rich.example.com/en/quick/3
http://lottery-winner.example.org/claim/1
https://prize-win.example.net/fr/claim/8
"""

WANTED = """
http://example.com/
https://www.example.org/en/about
https://example.net/de/12
http://news.example.com/en/2021/politics/481
https://www.daily-paper.example.org/fr/monde/77.html
http://blog.example.net/en/post/18
https://blog.gardener.example.com/en/roses/4
http://m.weather.example.org/de/berlin
https://m.recipes.example.net/es/sopa/31
http://www.library.example.com/catalogue/9021
https://museum.example.org/en/exhibitions/6
http://university.example.net/de/physik/kurse/3
https://www.school.example.com/en/timetable.html
http://docs.example.org/en/guide/install
https://docs.python.example.net/3/reference/lexical
http://wiki.example.com/en/Hilbert_curve
https://en.encyclopedia.example.org/wiki/Forest
http://shop.example.net/en/books/288
https://www.bakery.example.com/fr/pain/2
http://hospital.example.org/en/departments/heart
https://city-council.example.net/en/minutes/40
http://www.parliament.example.com/en/debates/119
https://open-data.example.org/en/tables/57
http://science-journal.example.net/en/articles/2310
https://history.example.com/en/rome/15.html
http://travel-notes.example.org/es/andes/8
https://music.example.net/en/concerts/620
http://www.chess-club.example.com/en/games/95
https://football.example.org/en/match/1204
http://cinema.example.net/fr/films/44/
https://m.theatre.example.com/de/stücke/7
http://photography.example.org/en/lenses/32
https://www.railway.example.net/de/fahrplan/5
http://harbour.example.com/en/ships/230
https://forum.example.org/en/thread/88412?page=3
http://forum.carpentry.example.net/en/oak/9#top
https://mail-archive.example.com/en/list/2019/04
http://www.nature-walks.example.org/en/301?utm_source=feed
https://blog.astronomy.example.net/en/665?page=2&ref=x
http://kitchen.example.com/es/940.html
https://www.thornton.example.org/en/512
http://blog.hatherly.example.net/en/73/
https://m.renshaw.example.com/fr/418#top
http://northend.example.org/de/856
https://blog.stanhope.example.com/es/127.html
http://www.eastington.example.net/en/999
https://atherstone.example.org/en/241/
http://m.ingleby.example.com/en/368?page=2
https://www.ouseburn.example.net/fr/70
http://thirsk.example.org/en/584.html
https://blog.whitby.example.com/de/455
http://www.leeds.example.net/es/206/
https://trondheim.example.org/en/17
http://m.antwerp.example.com/fr/733
https://nantes.example.net/fr/92?utm_source=feed
http://blog.oviedo.example.org/es/648
https://www.bremen.example.com/de/319#top
http://heidelberg.example.net/de/880.html
https://m.sheffield.example.org/en/164
http://blog.arden.example.com/en/27
https://wharfe.example.net/en/501/
http://www.onslow.example.org/en/436
https://reading.example.com/en/753
http://handel.example.net/en/68?page=2&ref=x
https://m.threlkeld.example.org/en/295.html
http://www.tyne.example.com/en/812
https://blog.edenbridge.example.net/en/347
http://hastings.example.org/fr/129
https://www.orton.example.com/en/574#top
http://m.shanklin.example.net/de/606
https://blog.thame.example.org/es/43
http://lyme.example.com/en/918/
https://www.erith.example.net/en/250
"""


def labelled_urls() -> list[tuple[str, int]]:
    """Rows (url, unwanted)."""
    return [(url, 1) for url in UNWANTED.split()] + [(url, 0) for url in WANTED.split()]
