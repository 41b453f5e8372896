"""End-to-end pipeline that ingests metrics and web logs into stores and builds dashboards in one job."""
