"""Object-name filters and regex relabelling of broker readings."""

import datetime as dt
import re

from reviewpulse.operators import readings as RD
from reviewpulse.plans import readings as PR

T0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
SCHEMA = "ts timestamp, broker string, object_name string, reading string, value double"


def readings(spark, names):
    return spark.createDataFrame([(T0, "b1", n, "r", 1.0) for n in names], SCHEMA)


def test_filter_patterns(spark):
    # Object names made up for the test.
    names = ["kafka.log:type=Log,name=Size,topic=t,partition=0",
             "kafka.log:type=Log,name=LogEndOffset,topic=t,partition=0",
             "kafka.server:type=KafkaServer,name=BrokerState",
             "kafka.server:name=BrokerState,type=KafkaServer",
             "kafka.server:type=KafkaServer,name=BrokerState,extra=1",
             "kafka.server:type=BrokerTopicMetrics,name=BytesInPerSec,topic=a b",
             "kafka.utils:type=Throttler", "java.lang:type=Memory", "other:type=x"]
    filters = [("allow", "kafka.log:*"), ("allow", "kafka.server:type=KafkaServer,name=BrokerState"),
               ("allow", "kafka.server:type=BrokerTopicMetrics,*"), ("allow", "java.lang:*"),
               ("deny", "kafka.log:type=Log,name=LogEndOffset,*"), ("deny", "kafka.utils:*")]
    kept = {r["object_name"] for r in RD.filter_readings(readings(spark, names), filters).collect()}
    assert kept == {names[0], names[2], names[3], names[5], names[7]}
    everything = RD.filter_readings(readings(spark, names), [("deny", "other:*")]).count()
    assert everything == len(names) - 1


def test_relabel_first_match_wins(spark):
    # A bakery's ovens, made up for the test.
    rules = [(2, "bakery<oven=(\\d+), shelf=([a-z]+)><>Heat", "oven_heat_$2", {"oven": "no $1", "Site": "north"}),
             (1, "never<(.+)>", "x", {}),
             (3, "bakery<(.+)><>(\\w+)", "bakery.$1-$2 now", {})]
    df = spark.createDataFrame(
        [(T0, "b1", "o", "bakery<oven=7, shelf=top><>Heat", 5.0),
         (T0, "b1", "o", "bakery<Door><>Opened", 1.0),
         (T0, "b1", "o", "unmatched<>Value", 1.0)], SCHEMA)
    out = {r["metric"]: r["labels"] for r in RD.relabel(df, rules).collect()}
    assert out == {"oven_heat_top": {"oven": "no 7", "site": "north"}, "bakery_door_opened_now": {}}


def _brute_filter(name, filters):
    dom, _, rest = name.partition(":")
    props = set(p for p in rest.split(",") if p)

    def match(p):
        d, _, r = p.partition(":")
        if d != dom:
            return False
        if r == "*":
            return True
        want = [x for x in r.split(",") if x]
        if want and want[-1] == "*":
            return set(want[:-1]) <= props
        return set(want) == props

    allow = [p for k, p in filters if k == "allow"]
    deny = [p for k, p in filters if k == "deny"]
    return (not allow or any(map(match, allow))) and not any(map(match, deny))


def test_filter_and_relabel_match_brute_force(spark, tables):
    filters = PR.object_filters(spark, tables)
    raw = spark.read.parquet(f"{tables}/jmx_readings.parquet").collect()
    want = sorted(r["object_name"] for r in raw if _brute_filter(r["object_name"], filters))
    got = sorted(r["object_name"] for r in PR.filter_readings(spark, tables).collect())
    assert got == want
    rules = sorted(PR.relabel_rules(spark, tables))
    expected = []
    for r in raw:
        for no, pat, name, labels in rules:
            m = re.fullmatch(pat, r["reading"], flags=re.S | re.A)
            if m:
                sub = lambda t: re.sub(r"\$(\d+)", lambda g: m.group(int(g.group(1))), t)
                metric = re.sub(r"[^a-z0-9_:]", "_", sub(name).lower())
                expected.append((metric, tuple(sorted((k.lower(), sub(v)) for k, v in labels.items()))))
                break
    got = [(r["metric"], tuple(sorted(r["labels"].items())))
           for r in PR.relabel_readings(spark, tables).collect()]
    assert sorted(got) == sorted(expected)


def test_ingested_samples_carry_target_labels(spark, tables):
    s = PR.ingest_jmx_readings(spark, tables)
    kept = PR.filter_readings(spark, tables)
    assert s.count() == RD.relabel(kept, PR.relabel_rules(spark, tables)).count()
    labels = [r["labels"] for r in s.limit(50).collect()]
    assert all(lab["job"] == "kafka" and lab["monitor"] == "lab" and "instance" in lab for lab in labels)
