"""DataFrame operators over the replica tables, grouped by business area."""
