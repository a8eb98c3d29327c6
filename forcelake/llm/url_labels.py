"""A small labelled seed dataset for bootstrapping the URL filter until custom labels are available.

The URLs are synthetic and use the reserved example domains. Both classes share those domains, so only the subdomain
and path distinguish them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from forcelake.storage import create_local_df

# Gambling, pharmacy spam, adult sites, link farms, piracy and scams.
_BLOCKED_URLS = """
    best-casino.example.com/bonus/free-spins        www.casino-jackpot.example.net/slots/play-now
    free-casino.example.org/en/bonus                m.poker-win.example.com/de/jackpot/77
    live-bets.example.net/sports/betting-odds       www.sure-bets.example.org/es/tips/free
    bets-bonus.example.com/fr/1042                  blog.slots-free.example.net/casino.html
    cheap-pills.example.org/buy/no-prescription     www.pills-discount.example.com/en/cheap/5310
    buy-viagra.example.net/order-now                m.diet-pills.example.org/miracle/cheap.html
    xxx-videos.example.com/adult/free               www.free-porn.example.net/xxx/2288
    hot-cams.example.org/adult/live                 m.adult-xxx.example.com/en/porn
    link-farm.example.net/seo/backlinks             www.content-farm.example.org/en/9314
    spam-links.example.com/cheap-backlinks          blog.seo-spam.example.net/de/keywords/604
    click-farm.example.org/buy-followers            www.bulk-spam.example.com/fr/offers.html
    free-warez.example.net/crack/keygen             www.crack-keygen.example.org/download/free
    free-movies.example.com/torrent/crack           m.win-prize.example.net/claim/free-gift
    www.get-rich.example.org/free-money/now         crypto-giveaway.example.com/win/bonus
    payday-loans.example.net/cheap/instant-cash     verify-account.example.org/claim-prize.html
"""
# News, reference, science, software, public services, hobbies and personal sites.
_ALLOWED_URLS = """
    news.example.com/world/2021/election            www.daily-times.example.net/en/4821
    m.weather.example.org/forecast/today            blog.herald.example.com/de/1375.html
    wiki.example.org/history/ancient-rome           www.dictionary.example.com/fr/mots/
    library.example.net/catalogue/books/9034        m.encyclopedia.example.org/es/2210
    journal.example.org/articles/genetics           www.university.example.net/physics/lectures
    research.example.com/papers/718.html            blog.astronomy.example.org/en/663/
    docs.example.net/guide/installation             www.free-software.example.org/en/manual
    forum.example.com/threads/python-question       m.developers.example.net/de/5097
    www.city-council.example.org/services/waste     health.example.net/advice/vaccination
    museum.example.com/fr/expositions/              www.railway.example.net/es/horarios.html
    recipes.example.org/bread/sourdough             blog.gardening.example.net/en/3846
    www.hiking.example.com/trails/north             m.chess-club.example.org/results/2020
    www.anna-stein.example.net/about                blog.theatre.example.com/en/reviews/152
    shop.example.org/furniture/tables               www.nordhaus.example.com/de/kontakt
    m.lanterne.example.net/fr/7759/                 www.rincon.example.org/es/408.html
    school.example.com/timetable                    blog.stonethrow.example.org/en/2964
    www.other-end.example.net/notes/61              m.photography.example.com/gallery/
    example.com/                                    example.net/index.html
    example.org/en/                                 www.example.org
"""


def load_labelled_urls(spark: SparkSession) -> DataFrame:
    """Return the seed dataset as a DataFrame with ``url`` and ``blocked`` columns."""
    classes = ((_BLOCKED_URLS, True), (_ALLOWED_URLS, False))
    rows = [
        (f"https://{url}", blocked) for urls, blocked in classes for url in urls.split()
    ]
    return create_local_df(spark, rows, "url string, blocked boolean")
