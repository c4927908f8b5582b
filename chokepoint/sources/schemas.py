"""DDL schemas of the raw tables. Dates and many numeric fields arrive as strings; all columns are nullable."""

RAW_SCHEMAS = {
    # Daily bars (feeds: commodity, digital) and monthly spot prices (feed: spot).
    "price_bars": """
        feed string, symbol string, date string, open double, high double, low double, close double,
        commodity string, product string, product_name string, duoarea string, period string, value double,
        loaded_at timestamp_ntz""",
    # Tanker prices (feeds: dirty, clean) and freight index bars (feed: index).
    "freight_quotes": """
        feed string, symbol string, date string, commodity string, price string, open string, high string,
        low string, close string, loaded_at timestamp_ntz""",
    # Forecasts in wide format, with four horizons per row (feeds: commodity, digital, freight).
    "forecast_sheets": """
        feed string, symbol string, name string, date string, last double, unit string, url string,
        importance bigint,
        forecast1 double, forecastdate1 string, forecast1_perc_change double,
        forecast2 double, forecastdate2 string, forecast2_perc_change double,
        forecast3 double, forecastdate3 string, forecast3_perc_change double,
        forecast4 double, forecastdate4 string, forecast4_perc_change double""",
    # News stories tagged upstream (feeds: historic, recent, mining).
    "news_stories": """
        feed string, id bigint, commodity string, title string, date string, description string,
        article_text string, country string, category string, symbol string, url string, importance string,
        tag string, confidence string, loaded_at timestamp_ntz""",
    # Free-text market commentary (feeds: commodity, digital, agri, freight).
    "market_notes": """
        feed string, date string, commodity string, countries string, reason_type string, opinion string,
        reasons string, summaries string, prompts string, model_answer string, source string,
        change_type string, outlook string""",
    # Customs import line items for a single country.
    "customs_lines": """
        year string, month string, date string, category string, customsitem_2_digits string,
        customsitem_6_digits string, customsitem_8_digits string, description string, origin_country string,
        quantity string, quantity_measurementunitid string, quantity_measurementunitname string,
        currencycode string, currencyamount string, generalcustomstax string, purchasetax string, vat string,
        exempt_customsitem string, customshouse string, autonomytype string, autonomytypeid bigint,
        governmentproceduretypeenglishname string, governmentproceduretypename string, termsofsale string,
        tradeagreementname string, istradeagreementwithquota string, loaded_at timestamp_ntz""",
    # Monthly global exports by reporter, partner and commodity code.
    "trade_exports": """
        typecode string, freqcode string, refperiodid bigint, refyear bigint, refmonth bigint, period string,
        reportercode bigint, reporteriso string, reporterdesc string, flowcode string, flowdesc string,
        partnercode bigint, partneriso string, partnerdesc string, partner2code bigint, partner2iso string,
        partner2desc string, classificationcode string, classificationsearchcode string,
        isoriginalclassification boolean, cmdcode bigint, cmddesc string, aggrlevel bigint, isleaf boolean,
        customscode string, customsdesc string, moscode bigint, motcode bigint, motdesc string,
        qtyunitcode bigint, qtyunitabbr string, qty double, isqtyestimated boolean, altqtyunitcode bigint,
        altqtyunitabbr string, altqty double, isaltqtyestimated boolean, netwgt double,
        isnetwgtestimated boolean, grosswgt double, isgrosswgtestimated boolean, cifvalue double,
        fobvalue double, primaryvalue double, legacyestimationflag bigint, isreported boolean,
        isaggregate boolean, cmd_code bigint, loaded_at timestamp_ntz""",
    # Release metadata per trade reporter and month.
    "trade_releases": """
        datasetcode bigint, typecode string, freqcode string, period string, reportercode bigint,
        reporteriso string, reporterdesc string, classificationcode string, classificationsearchcode string,
        isoriginalclassification boolean, isextendedflowcode boolean, isextendedpartnercode boolean,
        isextendedpartner2code boolean, isextendedcmdcode boolean, isextendedcustomscode boolean,
        isextendedmotcode boolean, totalrecords bigint, datasetchecksum bigint, firstreleased string,
        lastreleased string, totalrecords_prev bigint, prev_periods bigint, totalrecords_normalized double""",
    # Monthly supply and demand in long format, with one measure per row (feeds: agri, oil, industrial).
    "supply_reports": """
        feed string, date string, commodity_code bigint, commodity_description string, country_code string,
        country_name string, unit_id bigint, unit_description string, attribute_id bigint,
        attribute_description string, month bigint, calendar_year bigint, value double, converted_value double,
        energy_product string, ref_area string, flow_breakdown string, unit_measure string, obs_value string,
        symbol string, category string, loaded_at timestamp_ntz""",
    # Coded events with subject, action, object and location (feeds: live, archive).
    "geo_events": """
        feed string, date string, title string, snippet string, subject string, subject_type string,
        subject_country string, action string, action_root_code string, action_root_name string,
        action_code string, action_name string, object string, object_type string, object_country string,
        category string, location string, location_country string, location_country_name string,
        location_country_region string, loc_lat string, loc_lon string, cluster_all string, event_count string,
        data_source string, loaded_at timestamp_ntz""",
    # Manually maintained mapping of commodity names and codes across feeds.
    "commodity_crosswalk": """
        sub_commodity string, mapped_commodity_name string, hs_name string, hs_code string,
        news_commodity string, price_commodity string, supply_commodity string, supply_sub_commodity string""",
    # Combined lookup table: each map_name maps codes to a label and an optional weight.
    "code_maps": "entry_id bigint, map_name string, code string, label string, weight double",
}
