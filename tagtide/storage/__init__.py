"""Result storage: the three tiers, saved reports and external key-value stores."""
