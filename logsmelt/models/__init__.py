"""Statistical models of agent behaviour, fitted on the silver layer."""
