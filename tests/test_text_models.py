import os
import subprocess
import sys
from pathlib import Path

import pytest
from supportlens.operators.tickets import PriorityCueBackend, ticket_triage


def test_ticket_triage_keeps_only_known_labels(spark):
    recs = spark.createDataFrame(
        [("p1", "T1", "Outage in town, no service", "High"), ("p2", "T2", "", " low "),
         ("p3", "T3", "Question about plans", "Medium"), ("p3b", "T3", "Question about plans", "Medium")],
        "path string, ticket_id string, description string, priority string")
    got = {r.ticket_id: (r.ai_priority, r.header_priority) for r in ticket_triage(recs).collect()}
    assert got == {"T1": ("critical", "high"), "T2": (None, "low"), "T3": ("low", "medium")}

    class Chatty(PriorityCueBackend):
        name = "chatty"

        def complete(self, prompt):
            return "Priority: HIGH"

    assert {r.ai_priority for r in ticket_triage(recs, Chatty()).collect()} == {None}
