"""Customer behavioural features derived from pre-loan sales history."""
