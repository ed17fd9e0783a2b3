"""Crawl jobs for request planning, fetching and category pagination."""

from gondola.plans.crawl.end_to_end import fetch_and_ingest
from gondola.plans.crawl.fetching import (
    fetch_html_captured,
    fetch_json_captured,
    host_request_schedule,
    live_crawl,
    request_defaults,
)
from gondola.plans.crawl.pagination import crawl_in_rounds, live_pagination
from gondola.plans.crawl.planning import (
    category_work_list,
    category_work_slice,
    crawl_resume_requests,
    graphql_category_requests,
    graphql_request_payloads,
    html_page_requests,
    html_resume_requests,
    rest_page_requests,
    run_opening_requests,
)
from gondola.plans.crawl.storefronts import (
    graphql_crawl_in_rounds,
    html_crawl_in_rounds,
    live_crawl_and_ingest,
)

__all__ = [
    "category_work_list",
    "category_work_slice",
    "crawl_in_rounds",
    "crawl_resume_requests",
    "fetch_and_ingest",
    "fetch_html_captured",
    "fetch_json_captured",
    "graphql_category_requests",
    "graphql_crawl_in_rounds",
    "graphql_request_payloads",
    "host_request_schedule",
    "html_crawl_in_rounds",
    "html_page_requests",
    "html_resume_requests",
    "live_crawl",
    "live_crawl_and_ingest",
    "live_pagination",
    "request_defaults",
    "rest_page_requests",
    "run_opening_requests",
]
