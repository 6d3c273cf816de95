"""DataFrame operators, grouped by the stage of the RTO workflow they serve."""
