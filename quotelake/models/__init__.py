"""Statistical models of trading pairs' price movements, fitted and applied on the cluster."""
