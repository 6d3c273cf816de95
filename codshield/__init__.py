"""codshield: Spark jobs for cash-on-delivery return-to-origin (RTO) risk.

The library reads a marketplace's order feed, checkout telemetry and shopper
profiles, cleans them, describes where returns concentrate, scores every order,
chooses the most profitable checkout action under a customer-value guardrail,
and measures those actions through telemetry and an A/B test.  Every operator is
a ``DataFrame -> DataFrame`` function built from Spark SQL expressions, so the
work is planned by Catalyst and spread over the cluster.
"""

__version__ = "0.1.0"
