"""Fixed lookup texts of the risk service, stated as plain data.

They are small, fixed dictionaries, so operators turn them into literal maps
(``create_map``) evaluated inside generated code instead of joins.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Product families whose onboarding is structurally long (risk rule 3 default set).
HIGH_RISK_FAMILIES = (
    "Screening Plus",
    "Data Insights",
    "Senior Living Kit",
    "Professional Services",
    "Data Migration",
)

# Factor name -> one-line description shown with a scored request.
FACTOR_DESCRIPTIONS = {
    "Implementation Type": "New implementations take ~2× longer than add-ons historically.",
    "Product Family": "Some product families have structurally longer onboarding cycles.",
    "On Hold Days (historical)": "This PMC has a history of extended hold periods.",
    "Previously Deployed Product": "First-time deployments carry higher implementation risk.",
    "PMC Total Units": "Larger portfolios increase coordination complexity.",
    "PMC Total Properties": "More properties means more stakeholders and touchpoints.",
    "Dependency Delay": "Unresolved product or service dependencies are a key predictor.",
    "Total Blocked Days": "Blocked time extends MTTI significantly.",
    "SLA Violation Count": "Past SLA breaches signal systemic execution challenges.",
    "Special Handling Required": "Non-standard handling adds coordination overhead.",
    "CSM Coverage Model": "Coverage model influences engagement capacity.",
    "Territory": "Certain territories have lower implementation throughput.",
    "Business Type": "Some business segments have more complex requirements.",
    "Sales Type": "New logo deals are more complex than expansions.",
    "Referred to Sales Days": "Longer pre-sales cycles correlate with implementation friction.",
    "Initial Outreach Days": "Delayed initial outreach signals lower client readiness.",
}
DEFAULT_DESCRIPTION = "Contributes to implementation risk."

# Factor name -> (next action, owner) for rule-based recommendations.
FACTOR_ACTIONS = {
    "Implementation Type": ("Verify implementation type matches scope; reassign EM if needed", "Impl Manager"),
    "Product Family": ("Assign product-specialist EM and schedule kickoff for this product family", "Product EM"),
    "Sales Type": ("Review sales commitment and validate scope with Sales before kickoff", "Sales Ops"),
    "Business Type": ("Tailor onboarding checklist and SLA expectations for this business type", "CSM"),
    "Territory": ("Coordinate regional resource availability and scheduling", "Regional Lead"),
    "CSM Coverage Model": ("Confirm CSM assignment and schedule recurring check-ins", "CSM Manager"),
    "On Hold Days (historical)": ("Review historical hold patterns; create hold-mitigation plan upfront", "Impl Manager"),
    "Referred to Sales Days": ("Expedite sales-to-implementation handoff to reduce ramp time", "Sales Ops"),
    "Initial Outreach Days": ("Initiate client contact within 24 h and log first touchpoint", "Impl Manager"),
    "PMC Total Properties": ("Scale implementation team to match property count; consider phased rollout", "Resource Mgr"),
    "PMC Total Units": ("Allocate additional capacity for large unit count", "Resource Mgr"),
    "Dependency Delay": ("Identify all upstream dependencies now and create a resolution timeline", "Impl Manager"),
    "Total Blocked Days": ("Escalate current blockers and assign daily status owner until cleared", "Escalation Team"),
    "Previously Deployed Product": ("Leverage prior deployment contacts to accelerate data migration", "Impl Manager"),
    "Special Handling": ("Assign senior EM experienced with special-handling accounts", "Sr. EM"),
    "SLA Violation Count": ("Open priority SLA remediation plan and flag account in CRM", "CSM + Finance"),
}
GENERIC_OWNER = "Impl Manager"

# Default action by score band when no factor has points: >= 65, >= 35, else.
DEFAULT_ACTION_HIGH = ("Escalate to senior implementation leadership for immediate triage", "Sr. EM")
DEFAULT_ACTION_MEDIUM = ("Schedule a risk-review call within the next 5 business days", "Impl Manager")
DEFAULT_ACTION_LOW = ("Proceed with standard implementation process and monitor milestones", "Impl Manager")

# Standard actions per tier when a logged service answer is unusable (unknown tier -> Medium).
FALLBACK_TIER_ACTIONS = {
    "High": (
        "Assign a dedicated senior Engagement Manager immediately",
        "Escalate to Platinum Support and flag in CRM",
        "Schedule weekly risk-review cadence with all stakeholders",
    ),
    "Medium": (
        "Schedule proactive CSM check-in within 5 business days",
        "Confirm all client deliverables are ready before start date",
    ),
    "Low": (
        "Proceed with standard implementation process",
        "Monitor key milestones on routine cadence",
    ),
}

# Standard recommendation text per duration tier for a scored request.
TIER_RECOMMENDATIONS = {
    "High": (
        "This booking is likely to experience significant implementation delays. "
        "Assign a dedicated Engagement Manager, escalate to Platinum Support, "
        "and validate the conversion timeline immediately."
    ),
    "Medium": (
        "Monitor this booking closely. Schedule proactive CSM check-ins and confirm "
        "all client deliverables are ready before the scheduled start date."
    ),
    "Low": (
        "Smooth implementation expected. Standard monitoring cadence is sufficient. "
        "Continue with the assigned implementation team."
    ),
}

# Model feature -> readable label.
FEATURE_LABELS = {
    "impl_type": "Implementation Type",
    "product_family": "Product Family",
    "sales_type": "Sales Type",
    "business_type": "Business Type",
    "territory": "Territory",
    "csm_model": "CSM Coverage Model",
    "on_hold_days": "On Hold Days (historical)",
    "referred_sales_days": "Referred to Sales Days",
    "initial_outreach_days": "Initial Outreach Days",
    "pmc_properties": "PMC Total Properties",
    "pmc_units": "PMC Total Units",
    "dependency_delay": "Dependency Delay",
    "blocked_days": "Total Blocked Days",
    "prev_deployed": "Previously Deployed Product",
    "special_handling": "Special Handling Required",
    "sla_violations": "SLA Violation Count",
}

# Existing-solution keyword -> solution family, first match wins, in this order.
SOLUTION_KEYWORDS = (
    ("Resident", "Property Management"),
    ("Maintenance", "Property Management"),
    ("Leasing", "Screening & Leasing"),
    ("Screening", "Screening & Leasing"),
    ("Portal", "Screening & Leasing"),
    ("Accounting", "Accounting & Finance"),
    ("Utility", "Accounting & Finance"),
    ("Payments", "Accounting & Finance"),
    ("Spend", "Accounting & Finance"),
    ("Revenue", "Revenue & Analytics"),
    ("Insights", "Revenue & Analytics"),
    ("Analytics", "Revenue & Analytics"),
)
#: What to do next for a request of each score tier, as short tags.
TIER_TAGS = {
    "High": ("Assign Senior EM", "Flag Finance", "Weekly CSM"),
    "Medium": ("Assign CSM", "30-day check-in"),
    "Low": ("Standard process",),
}


def literal_map(d: dict) -> Column:
    """A fixed Python dict as a Spark map literal."""
    items = []
    for k, v in d.items():
        items.extend([F.lit(k), F.lit(v)])
    return F.create_map(*items)


def lookup(d: dict, key: Column, default: Column | str | None = None) -> Column:
    v = F.try_element_at(literal_map(d), key) if d else F.lit(None)
    if default is None:
        return v
    return F.coalesce(v, default if isinstance(default, Column) else F.lit(default))
