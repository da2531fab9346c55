{{dashboard_latest_headlines}}
