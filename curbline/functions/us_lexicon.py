"""A starter lexicon for the United States. For more complete postal word lists, pass a lexicon table."""

from curbline.functions.lexicon import Lexicon

# State codes and the most common postal abbreviations, as "term=standard".
_ENTRIES = {
    "state": """
        alabama=al, alaska=ak, american samoa=as, arizona=az, arkansas=ar, california=ca, colorado=co,
        connecticut=ct, delaware=de, district of columbia=dc, florida=fl, georgia=ga, guam=gu, hawaii=hi,
        idaho=id, illinois=il, indiana=in, iowa=ia, kansas=ks, kentucky=ky, louisiana=la, maine=me,
        maryland=md, massachusetts=ma, michigan=mi, minnesota=mn, mississippi=ms, missouri=mo, montana=mt,
        nebraska=ne, nevada=nv, new hampshire=nh, new jersey=nj, new mexico=nm, new york=ny,
        north carolina=nc, north dakota=nd, northern mariana islands=mp, ohio=oh, oklahoma=ok, oregon=or,
        pennsylvania=pa, puerto rico=pr, rhode island=ri, south carolina=sc, south dakota=sd, tennessee=tn,
        texas=tx, utah=ut, vermont=vt, virgin islands=vi, virginia=va, washington=wa, west virginia=wv,
        wisconsin=wi, wyoming=wy""",
    "direction": "north=n, northeast=ne, east=e, southeast=se, south=s, southwest=sw, west=w, northwest=nw",
    "qualifier": "alternate=alt, business=bus, bypass=byp, private=pvt",
    "prefix": "avenue=ave, county road=co rd, highway=hwy, route=rte, state highway=state hwy, us highway=us hwy",
    "suffix": """
        alley=aly, av=ave, avenue=ave, boulevard=blvd, circle=cir, court=ct, cove=cv, crescent=cres,
        crossing=xing, drive=dr, expressway=expy, freeway=fwy, highway=hwy, lane=ln, loop=loop, parkway=pkwy,
        pike=pike, place=pl, plaza=plz, road=rd, square=sq, street=st, terrace=ter, trail=trl, turnpike=tpke,
        way=way""",
    "name": "ft=fort, hts=heights, lk=lake, mt=mount, mtn=mountain, pt=point, spgs=springs, st=saint",
    "placeholder": "homeless=homeless, n/a=n/a, none=none, unknown=unknown",
}


def us_lexicon() -> Lexicon:
    """Build the starter lexicon. Institutions are omitted because they are specific to each data provider."""
    mappings = [
        (kind, *entry.strip().split("="))
        for kind, entries in _ENTRIES.items()
        for entry in entries.split(",")
    ]
    return Lexicon(
        {
            (kind, form, standard)
            for kind, term, standard in mappings
            for form in (term, standard)
        }
    )
