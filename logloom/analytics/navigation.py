"""Clickstream analyses of how visitors move between pages.

A *page view* is a request to a site for a path that is not an asset, download or service call, regardless
of method or status. Its *page* is the site concatenated with the path.
"""

from pyspark.sql import DataFrame

from logloom.functions.sql import extend, named_columns
from logloom.functions.urls import is_page, referrer_host, referrer_path, request_path
from logloom.operators import graphs
from logloom.operators.frequencies import count_hits_by
from logloom.operators.joins import with_share
from logloom.operators.ordered import with_previous
from logloom.operators.sessions import SESSION_GAP_SECONDS, sessionize_requests
from logloom.sources.scratch import materialize

# A visitor is identified by site, IP and user agent, which distinguishes most users behind a shared gateway.
VISITOR_KEY = ("site", "ip", "user_agent")


def page_views(requests: DataFrame) -> DataFrame:
    """Filter requests to page views and add ``path``, ``page``, ``referrer_host`` and ``referrer_page``."""
    return extend(
        requests.filter(f"site IS NOT NULL AND {is_page('uri')}"),
        path=request_path("uri"),
        page="concat(site, path)",
        referrer_host=referrer_host("referrer"),
        referrer_page=f"concat(referrer_host, {referrer_path('referrer')})",
    )


def entry_pages(
    requests: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS
) -> DataFrame:
    """Return the visit count, bounce rate, mean page views and mean duration per entry page.

    A visit is a session of one visitor's page views with no inactivity gap longer than ``gap_seconds``.
    """
    sessions = sessionize_requests(
        extend(page_views(requests), uri="page"), gap_seconds, VISITOR_KEY
    )
    return sessions.groupBy(*named_columns(page="entry_path")).agg(
        *named_columns(
            visits="count(*)",
            bounce_rate="count_if(hits = 1) / count(*)",
            mean_views="sum(hits) / count(*)",
            mean_seconds="sum(unix_seconds(end_ts) - unix_seconds(start_ts)) / count(*)",
        )
    )


def page_transitions(
    requests: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS
) -> DataFrame:
    """Count transitions from each path to the next, or to ``(exit)`` if no view follows within ``gap_seconds``."""
    views = page_views(requests).select(
        *VISITOR_KEY,
        "request_id",
        *named_columns(view="struct(unix_seconds(ts) AS second, path)"),
    )
    # In descending time order, ``previous`` holds the visitor's next view.
    views_with_next = with_previous(
        views, VISITOR_KEY, ["-view.second", "~request_id"], "view"
    )
    transition_columns = named_columns(
        from_path="view.path",
        to_path=f"IF(previous.second - view.second <= {gap_seconds}, previous.path, '(exit)')",
    )
    counts = views_with_next.groupBy("site", *transition_columns).agg(
        *named_columns(transitions="count(*)")
    )
    return with_share(counts, "transitions", ["site", "from_path"])


def landing_attribution(
    requests: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS
) -> DataFrame:
    """Attribute each page view to its landing page view by following the referrer chain.

    A view's parent is the latest earlier view of its referrer page with the same IP and user agent,
    if at most ``gap_seconds`` older. This as-of lookup avoids a self-join by emitting each view twice:
    as a candidate parent (``is_offer``) keyed by its own page, and as a lookup row keyed by its referrer page.
    """
    stacked_df = page_views(requests).selectExpr(
        "ip",
        "user_agent",
        "request_id",
        "unix_seconds(ts) AS second",
        """stack(2, true, page, NULL, NULL, false, referrer_page, page, referrer_host)
           AS (is_offer, about, landing_page, source_host)""",
    )
    matched_df = with_previous(
        stacked_df,
        keys=["ip", "user_agent", "about"],
        order=["second", "request_id", "is_offer"],
        value="IF(is_offer, struct(second, request_id), NULL)",
    )
    views = materialize(
        matched_df.filter("NOT is_offer").select(
            *named_columns(
                node="request_id",
                parent=f"IF(second - previous.second <= {gap_seconds}, previous.request_id, NULL)",
                landing="IF(parent IS NULL, struct(landing_page, source_host), NULL)",
            )
        )
    )
    landings = views.filter("parent IS NULL").selectExpr("node AS root", "landing")
    return (
        graphs.find_roots(views)
        .join(landings, "root")
        .selectExpr("node AS request_id", "root AS landing_id", "landing.*", "hops")
    )


def page_rank(
    requests: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute PageRank over the internal links that visitors followed, weighted by click count."""
    view_counts = _count_views_by_source(requests)
    edges = view_counts.filter("source IS NOT NULL").selectExpr(
        "source AS src", "page AS dst", "hits AS weight"
    )
    pages = (
        view_counts.selectExpr("page AS node", "IF(source IS NULL, 0, hits) AS clicks")
        .union(edges.selectExpr("src", "0"))
        .groupBy("node")
        .agg(*named_columns(clicks_in="sum(clicks)"))
    )
    scores = graphs.page_rank(edges, pages, iterations, damping)
    return pages.join(scores, "node").withColumnRenamed("node", "page")


def click_depth(requests: DataFrame) -> DataFrame:
    """Return the minimum number of clicks from the site's home page to each viewed page; null if unreachable."""
    view_counts = _count_views_by_source(requests)
    edges = view_counts.filter("source IS NOT NULL").selectExpr(
        "source AS src", "page AS dst"
    )
    home_pages = view_counts.selectExpr("concat(site, '/') AS node").distinct()
    pages = view_counts.groupBy("site", "path", *named_columns(node="page")).agg(
        *named_columns(hits="sum(hits)")
    )
    return pages.join(
        graphs.shortest_path_lengths(edges, home_pages), "node", "left"
    ).drop("node")


def _count_views_by_source(requests: DataFrame) -> DataFrame:
    """Count views per page and ``source``: the referrer if it is another page on the same site, else null."""
    views = extend(
        page_views(requests),
        source="IF(referrer_host = site AND referrer_page != page, referrer_page, NULL)",
    )
    return extend(
        materialize(count_hits_by(views, "site", "path", "source")),
        page="concat(site, path)",
    )
