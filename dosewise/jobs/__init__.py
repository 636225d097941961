"""End-to-end batch jobs: compute reports and publish them to stores."""
