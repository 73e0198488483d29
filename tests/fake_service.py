"""Fake weather service for tests. It uses a dummy API key and makes no network calls."""

import json
import sys

from pyspark import cloudpickle

from tests.samples import make_payload
from veleta.sources.http_service import HttpService, Reply

cloudpickle.register_pickle_by_value(sys.modules[__name__])

FAKE_API_KEY = "made-up-key"
_PAYLOAD = json.loads(make_payload())


class ScriptedTransport:
    """Fake transport that replays the responses listed in a city name, e.g. ``429 timeout 200``.

    Title-case city names always get a successful weather response.
    """

    def __init__(self):
        self.scripts = {}

    def __call__(self, url, params, timeout_s):
        city = params["q"]
        if city.istitle():
            return Reply(200, body=json.dumps({**_PAYLOAD, "name": city}))
        step = self.scripts.setdefault(city, city.split()).pop(0)
        if step == "crash":
            raise RuntimeError(f"could not reach {url}?appid={params['appid']}")
        if step == "echo":
            return Reply(400, body=json.dumps({**params, "timeout": timeout_s}))
        return (
            Reply(int(step), body=json.dumps(_PAYLOAD))
            if step.isdigit()
            else Reply(None, step)
        )


def make_fake_service(**options) -> HttpService:
    options = {"open_transport": ScriptedTransport, "sleep": lambda _: None, **options}
    return HttpService("https://weather.invalid", FAKE_API_KEY, **options)


def make_counting_service(spark):
    """Return a fake service and an accumulator that counts its requests."""
    call_count = spark.sparkContext.accumulator(0)

    def handle_request(*request):
        call_count.add(1)
        return ScriptedTransport()(*request)

    return make_fake_service(open_transport=lambda: handle_request), call_count
