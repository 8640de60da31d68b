"""Clean, reconcile, profile and load semi-structured film data with Spark."""
