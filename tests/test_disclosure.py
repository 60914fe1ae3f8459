import datetime as dt

from custodia.operators.exposure import disclosed_values
from custodia.operators.least_privilege import missing_permissions
from helpers import OPEN, T0, person_frame, person_row, raw_frame, raw_record

HOUR = dt.timedelta(hours=1)


def lookup(key, **over):
    return raw_record(statement=f"select * from person where business_entity_id = {key}", **over)


def test_lookups_show_the_version_of_their_moment(spark):
    """Made-up persons and lookups: an address changed at noon, another person has none."""
    versions = person_frame(spark, [
        person_row(12, "A", end=T0, email_address="old@example.org"), person_row(12, "A", start=T0, email_address="new@example.org"),
        person_row(12, "A", start=T0 + 3 * HOUR, end=OPEN, email_address="later@example.org"),
        person_row(1, "B", email_address="b@example.org"), person_row(3, "C", email_address=None)])
    log = raw_frame(spark, [
        lookup(12, event_time=T0 - HOUR), lookup(12), lookup(12, event_time=T0 + HOUR), lookup(12, event_time=T0 + HOUR), lookup(3),
        lookup("012"), lookup(12, succeeded=False, event_time=T0 + 4 * HOUR), lookup(12, action_id="UP", event_time=T0 + 4 * HOUR),
        lookup("9" * 30), lookup(12, event_time=None)])
    got = {(r.business_entity_id, r.email_address): (r.first_shown, r.last_shown) for r in disclosed_values(log, versions, "email_address").collect()}
    assert got == {(12, "old@example.org"): (T0 - HOUR, T0 - HOUR), (12, "new@example.org"): (T0, T0 + HOUR)}


def test_grants_reach_through_roles_and_public_and_denials_win(spark):
    """A made-up directory: login 1 holds role 2, which holds role 3."""
    directory = spark.createDataFrame([(1, "ana", [2]), (2, "staff", [3]), (3, "readers", None), (4, "ben", [])],
                                      "principal_id int, principal_name string, member_of array<int>")
    needs = spark.createDataFrame([(p, a, "SELECT", 5) for p in (1, 4) for a in (10, 11, 12, 13, 14)],
                                  "principal_id int, asset_id long, permission string, events long")
    grants = spark.createDataFrame([
        (10, "SELECT", "readers", "GRANT", None), (11, "SELECT", "public", "GRANT", None), (11, "SELECT", "staff", "DENY", None),
        (12, "SELECT", "ana", "GRANT", "email"), (13, "UPDATE", "public", "GRANT", None), (14, "SELECT", "ben", "GRANT_WITH_GRANT_OPTION", None)],
        "asset_id long, permission string, grantee string, state string, column_name string")
    got = {(r.principal_id, r.asset_id, r.denied) for r in missing_permissions(needs, directory, grants).collect()}
    assert got == {(1, 11, True), (1, 12, False), (1, 13, False), (1, 14, False), (4, 10, False), (4, 12, False), (4, 13, False)}
