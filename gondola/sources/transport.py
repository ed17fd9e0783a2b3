"""Default HTTP transport for sending requests from executors."""

import urllib.error
import urllib.request

from gondola.operators.live_fetch import Transport


def http_transport(timeout_seconds: float = 30.0) -> Transport:
    """Create a ``urllib``-based transport that returns HTTP error responses instead of raising."""

    def send(
        method: str, url: str, headers: dict[str, str], payload: str | None
    ) -> tuple[int, str]:
        # URLs come from crawled pages, so restrict the scheme to block access to the executor's local files.
        if not url.lower().startswith(("http://", "https://")):
            raise ValueError(f"not a web address: {url}")
        data = None if payload is None else payload.encode()
        request = urllib.request.Request(url, data, headers, method=method)
        try:
            response = urllib.request.urlopen(request, timeout=timeout_seconds)
        except urllib.error.HTTPError as http_error:
            response = http_error
        with response:
            charset = response.headers.get_content_charset() or "utf-8"
            return response.status, response.read().decode(charset, errors="replace")

    return send
