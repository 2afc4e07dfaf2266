"""Statistical models of members and redemptions, trained with Spark ML."""
